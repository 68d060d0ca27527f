"""Cross-market price comparison over published facts and equivalence edges.

Both reports start from the latest price per (product, market) and reduce
with aggregations over ordering structs, so a product sold in every market,
or linked to very many equivalents, is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.operators.prices import latest_prices


def market_price_spread(facts: DataFrame) -> DataFrame:
    """Per product: markets priced, lowest and highest latest price, spread
    and the market with the lowest price (lowest market id on ties)."""
    latest = latest_prices(facts)
    per = latest.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("markets"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min(F.struct("price", "market_id")).alias("cheapest"),
    )
    return per.select(
        "product_id",
        F.col("markets").cast("bigint"),
        "min_price",
        "max_price",
        (F.col("max_price") - F.col("min_price")).cast("decimal(12,2)").alias("spread"),
        F.col("cheapest.market_id").cast("int").alias("cheapest_market_id"),
    )


def cheapest_equivalents(edges: DataFrame, facts: DataFrame) -> DataFrame:
    """Per product: the cheapest latest offer among its equivalent products.

    Ties go to the higher edge score, then the lower market id and product id.
    """
    latest = latest_prices(facts).select(
        F.col("product_id").alias("product_id_b"), "market_id", "price"
    )
    offers = edges.select("product_id_a", "product_id_b", "score").join(latest, "product_id_b")
    best = offers.groupBy("product_id_a").agg(
        F.min(
            F.struct(
                "price", (-F.col("score")).alias("neg_score"), "market_id", "product_id_b", "score"
            )
        ).alias("b")
    )
    return best.select(
        F.col("product_id_a").alias("product_id"),
        F.col("b.product_id_b").alias("equivalent_id"),
        F.col("b.market_id").cast("int").alias("market_id"),
        F.col("b.price").alias("price"),
        F.col("b.score").alias("score"),
    )


def price_change_report(facts: DataFrame) -> DataFrame:
    """Per (product, market): facts, price changes and when the last one was.

    A change is a time whose price differs from the previous one; of several
    facts at one time the lowest price counts. The previous fact is found with the chunked
    window of :mod:`gondola.operators.ordering`, so a product-market holding
    a large share of the facts is still spread over many tasks.
    """
    from gondola.operators.ordering import with_previous

    keys = ["product_id", "market_id"]
    times = facts.groupBy(*keys, "collected_at").agg(F.min("price").alias("price"), F.count(F.lit(1)).alias("n"))
    marked = with_previous(times, keys, ["collected_at"], "price")
    changed = ~F.col("is_first") & ~F.col("price").eqNullSafe(F.col("prev_price"))
    per = marked.groupBy(*keys).agg(
        F.sum("n").alias("facts"),
        F.count_if(changed).alias("changes"),
        F.min("collected_at").alias("first_seen"),
        F.max("collected_at").alias("last_seen"),
        F.max(F.struct(F.col("collected_at"), (-F.col("price")).alias("neg"))).alias("latest"),
        F.max(F.when(changed, F.col("collected_at"))).alias("last_change_at"),
    )
    return per.select(
        "product_id", F.col("market_id").cast("int"),
        F.col("facts").cast("bigint"), F.col("changes").cast("bigint"),
        "first_seen", "last_seen",
        (-F.col("latest.neg")).cast("decimal(12,2)").alias("last_price"),
        "last_change_at",
    )


def category_price_index(facts: DataFrame, catalog: DataFrame, markets: DataFrame) -> DataFrame:
    """Per category, market and week: the median latest price of common products.

    A product's price in a week (from Monday) is that of its newest fact up to
    the week's end, however old; of several at one time the lowest. It counts
    once every market has a price for it, so all are compared on the same
    products. Products outside the catalogue form the null category.
    """
    wanted = markets.select(F.count_distinct("market_id")).scalar()
    valid = facts.where("price > 0").join(markets.select("market_id").distinct(), "market_id", "left_semi")
    week = F.to_date(F.date_trunc("week", "collected_at")).alias("week")
    weekly = valid.groupBy("product_id", "market_id", week).agg(
        F.max(F.struct("collected_at", (-F.col("price")).alias("neg"))).alias("last"))
    last_week = valid.select(F.max(week)).scalar()
    common = (
        weekly.groupBy("product_id", "market_id").agg(F.min("week").alias("first"))
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.max("first").alias("start"))
        .where(F.col("n") == wanted).select("product_id", "start")
    )
    # A price holds from its week until the week of the next one.
    following = F.lead("week").over(Window.partitionBy("product_id", "market_id").orderBy("week"))
    held = weekly.withColumn("until", F.coalesce(F.date_sub(following, 7), last_week)).join(common, "product_id")
    start = F.greatest("week", "start")
    weeks = held.where(start <= F.col("until")).select(
        "product_id", "market_id", (-F.col("last.neg")).cast("double").alias("price"),
        F.explode(F.sequence(start, F.col("until"), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return weeks.join(catalog.select("product_id", "category_id"), "product_id", "left").groupBy(
        "category_id", F.col("market_id").cast("int").alias("market_id"), "week").agg(
        F.median("price").alias("median_price"), F.count(F.lit(1)).alias("products"))
