"""Which market moves the price of an article first, and who follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.operators.ordering import with_previous

FOLLOW_DAYS = 30


def price_moves_by_day(facts: DataFrame, families: DataFrame, markets: DataFrame) -> DataFrame:
    """The days on which a family became dearer or cheaper in a market.

    ``families`` names the family of every catalogue product. Facts of other
    products or unknown markets, and facts without a price, are left out; of
    several facts at the same time the lowest counts.
    """
    known = facts.where(F.col("price") > 0).join(markets.select("market_id").distinct(), "market_id", "left_semi")
    prices = known.groupBy("product_id", "market_id", "collected_at").agg(F.min("price").alias("price"))
    seen = with_previous(prices, ["product_id", "market_id"], ["collected_at"], "price")
    moved = seen.where(F.col("price") != F.col("prev_price")).select(
        "product_id", "market_id", F.unix_date(F.to_date("collected_at")).alias("day"),
        (F.col("price") > F.col("prev_price")).alias("rise"))
    return moved.join(families.select("product_id", "family_id"), "product_id").select(
        "family_id", "rise", "day", F.col("market_id").cast("int").alias("market_id")).distinct()


def price_leaders(facts: DataFrame, families: DataFrame, markets: DataFrame, days: int = FOLLOW_DAYS) -> DataFrame:
    """How often each market led or followed a family's price moves, and how fast it followed.

    A move leads if the family had none of its direction on the ``days`` days
    before. Another market follows with its next such move, at most ``days``
    later. So two leads are always further apart than anyone may follow, and
    each move belongs to the latest lead before it.
    """
    by_day = Window.partitionBy("family_id", "rise").orderBy("day")
    moves = price_moves_by_day(facts, families, markets)
    leads = F.count(F.lit(1)).over(by_day.rangeBetween(-days, -1)) == 0
    moves = moves.withColumn("leads", leads).withColumn(
        "lead_day", F.max(F.when(F.col("leads"), F.col("day"))).over(by_day))
    first = moves.groupBy("family_id", "rise", "lead_day", "market_id").agg((F.min("day") - F.col("lead_day")).alias("after"))
    follows = F.col("after").between(1, days)
    return first.groupBy("family_id", "market_id").agg(
        F.count_if(F.col("after") == 0).alias("led"),
        F.count_if(follows).alias("followed"),
        F.avg(F.when(follows, F.col("after"))).alias("mean_days"),
    )
