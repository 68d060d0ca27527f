"""The cost of one basket of everyday products in every market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions import text
from gondola.operators.dimensions import with_market_id
from gondola.operators.history import priced_offers
from gondola.session import keep

BASKET_SIZE = 30


def weekly_prices(offers: DataFrame, markets: DataFrame) -> DataFrame:
    """The lowest price of each product per market and week (from Monday, UTC).

    It is stored when this is called, as name keys are costly to build and the
    basket reads the prices several times.
    """
    week = F.to_date(F.date_trunc("week", "collected_at")).alias("week")
    # Names are reduced to distinct ones before their keys are built.
    named = priced_offers(offers).groupBy("market", "name", week).agg(F.min("price").alias("price"))
    keyed = with_market_id(named, markets).withColumn("product", text.normalize_name(F.col("name")))
    weekly = keyed.groupBy("product", F.col("market_id").cast("int").alias("market_id"), "week").agg(F.min("price").alias("price"))
    return keep(weekly, "weekly-prices").where(~text.is_missing(F.col("product")))


def basket_cost(offers: DataFrame, markets: DataFrame, size: int = BASKET_SIZE) -> DataFrame:
    """What the same ``size`` products cost in each market and week, and which of them it lacks.

    The basket holds products that every market has priced: those with most
    priced weeks in the market that prices them least often.
    """
    weekly = weekly_prices(offers, markets)
    ids = markets.select(F.col("market_id").cast("int").alias("market_id")).where("market_id IS NOT NULL").distinct()
    in_market = weekly.groupBy("product", "market_id").agg(F.count(F.lit(1)).alias("weeks"))
    everywhere = in_market.groupBy("product").agg(F.count(F.lit(1)).alias("markets"), F.min("weeks").alias("weeks")).where(
        F.col("markets") == ids.agg(F.count(F.lit(1))).scalar())
    chosen = everywhere.orderBy(F.desc("weeks"), "product").limit(size).select("product")
    basket = chosen.agg(F.sort_array(F.collect_list("product"))).scalar()
    priced = weekly.join(chosen, "product", "left_semi").groupBy("market_id", "week").agg(
        F.sum("price").alias("cost"), F.collect_list("product").alias("priced"))
    weeks = weekly.agg(F.min("week").alias("first"), F.max("week").alias("last")).select(
        F.explode(F.expr("sequence(first, last, INTERVAL 7 DAYS)")).alias("week"))
    # Markets are a fixed short list: each gets every week.
    all_ids = ids.agg(F.collect_list("market_id")).scalar()
    grid = weeks.select(F.explode(all_ids).alias("market_id"), "week")
    return grid.join(priced, ["market_id", "week"], "left").withColumn("basket", basket).select(
        "market_id", "week", F.size("basket").cast("bigint").alias("items"), F.col("cost").cast("decimal(22,2)").alias("cost"),
        F.array_except("basket", F.coalesce("priced", F.array().cast("array<string>"))).alias("missing"),
    )
