"""Small fixed dimensions (markets, categories) and how they are joined.

Both tables are fixed lists of a few rows that do not grow with the data.
How they are joined is left to Spark, which broadcasts a table by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def market_ids(markets: DataFrame) -> DataFrame:
    """Display name or alias → market id."""
    return markets.select("market", "market_id").dropDuplicates(["market"])


def resolve_markets(listings: DataFrame, markets: DataFrame) -> DataFrame:
    """Each distinct bronze market value with its id (null when unknown).

    Names match exactly, case and accents included; unknown markets keep a
    null id and are skipped by the price jobs.
    """
    distinct = listings.select("market").distinct()
    return distinct.join(market_ids(markets), "market", "left").select(
        "market", F.col("market_id").cast("int")
    )


def with_market_id(df: DataFrame, markets: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``market_id``; ``how='inner'`` skips unknown markets."""
    return df.join(market_ids(markets), "market", how)


def market_display_names(markets: DataFrame, market_key: str | None) -> DataFrame:
    """All display names and aliases of the market behind ``market_key``.

    ``None`` selects every market. An unknown key raises ``ValueError``.
    """
    if market_key is None:
        return markets.select("market", "market_id")
    ids = markets.where(F.col("market_key") == market_key).select("market_id")
    if ids.limit(1).count() == 0:
        raise ValueError(f"unknown market key: {market_key!r}")
    return markets.join(ids, "market_id", "left_semi").select("market", "market_id")
