"""Catalogue repair and run reports: backfills, distributions and counts.

Every report is one aggregation over the tables it describes; nothing is
collected to the driver to be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions import rules
from gondola.operators import catalog as C
from gondola.operators.dimensions import market_display_names, resolve_markets

GENERAL_CATEGORY = 9


def backfill_categories(catalog: DataFrame, profile: str = "v2") -> DataFrame:
    """Null-category products classified by name; unmatched get general."""
    rows = catalog.where(F.col("category_id").isNull())
    found = rules.classify_repair(F.col("name"), profile)
    return rows.select(
        "product_id",
        F.coalesce(found, F.lit(GENERAL_CATEGORY)).cast("int").alias("category_id"),
        found.isNotNull().alias("matched"),
    )


def repair_categories(catalog: DataFrame, profile: str = "v2") -> DataFrame:
    return backfill_categories(catalog, profile).select("product_id", "category_id")


def apply_categories(catalog: DataFrame, filled: DataFrame) -> DataFrame:
    """The catalogue with backfilled categories written in (nulls only)."""
    f = filled.select("product_id", F.col("category_id").alias("_filled"))
    out = catalog.join(f, "product_id", "left").withColumn(
        "category_id", F.coalesce(F.col("category_id"), F.col("_filled"))
    )
    return out.drop("_filled")


def category_distribution(catalog: DataFrame, categories: DataFrame, profile: str = "v2") -> DataFrame:
    """Per category: products assigned by the backfill, matched or defaulted."""
    filled = backfill_categories(catalog, profile)
    per = filled.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("assigned"), F.count_if("matched").alias("matched")
    )
    remaining = apply_categories(catalog, filled).select(
        F.count_if(F.col("category_id").isNull())
    ).scalar()
    out = categories.select("category_id", "name").join(per, "category_id", "left").withColumn(
        "remaining_null", remaining
    )
    return out.select(
        F.col("category_id").cast("int"), "name",
        F.coalesce("assigned", F.lit(0)).cast("bigint").alias("assigned"),
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        (F.coalesce("assigned", F.lit(0)) - F.coalesce("matched", F.lit(0))).cast("bigint").alias("unmatched"),
        F.col("remaining_null").cast("bigint"),
    )


def unmatched_sample(catalog: DataFrame, profile: str = "v2", n: int = 10) -> DataFrame:
    """The first ``n`` unclassified products by name, names cut to 80 chars."""
    filled = backfill_categories(catalog, profile).where(~F.col("matched"))
    rows = filled.join(catalog.select("product_id", "name"), "product_id")
    return rows.orderBy("name", "product_id").limit(n).select(
        "product_id", F.substring("name", 1, 80).alias("name_80")
    )


def unmapped_values(listings: DataFrame, catalog: DataFrame, markets: DataFrame) -> DataFrame:
    """Distinct unclassified labels of new products and unknown markets."""
    new_rows = C.new_product_rows(listings, catalog)
    labels = new_rows.where(
        rules.classify_migration(F.col("name"), F.col("category")).isNull()
        & (F.coalesce(F.col("category"), F.lit("")) != "")
    ).select(F.lit("label").alias("kind"), F.col("category").alias("value"), "market")
    unknown = resolve_markets(listings, markets).where(F.col("market_id").isNull()).select(
        F.lit("market").alias("kind"), F.col("market").alias("value"), F.lit(None).cast("string").alias("market")
    )
    return labels.unionByName(unknown).distinct()


def sync_summary(
    listings: DataFrame, facts: DataFrame, markets: DataFrame, market_key: str, as_of=None,
    added: DataFrame | None = None,
) -> DataFrame:
    """One row of sync outcome counts for a market key.

    The three counts are scalar subqueries of one plan, each a global
    aggregate computed in parallel and combined on a single row. A run hands
    over the facts it stored as ``added``, which are counted instead of being
    worked out again.
    """
    from gondola.operators.prices import market_changed_prices

    as_of = C.as_of_column(listings, as_of)
    sliced = C.market_slice(listings, markets, market_key)
    counts = sliced.agg(F.count(F.lit(1)).alias("total"))
    kept = C.publishable(sliced, as_of).select(F.count(F.lit(1))).scalar()
    if added is None:
        added = market_changed_prices(listings, facts, markets, market_key, as_of)
    inserted = added.select(F.count(F.lit(1))).scalar()
    errors = F.col("total") - kept
    return counts.select(
        F.lit(market_key).alias("market_key"),
        F.col("total").cast("bigint"),
        inserted.cast("bigint").alias("inserted"),
        errors.cast("bigint").alias("errors"),
        (F.col("total") - inserted - errors).cast("bigint").alias("ignored"),
    )


def migration_summary(
    listings: DataFrame, catalog: DataFrame, facts: DataFrame, markets: DataFrame, fresh: DataFrame | None = None
) -> DataFrame:
    """One row of migration outcome counts.

    Names are joined to the catalogue once, which tells new products from
    present ones, and facts are counted before duplicates are dropped, so that
    one pass gives both the facts and the listings behind them. A run hands over
    its stored candidates as ``fresh``, so that they are not worked out again.
    """
    from gondola.operators.prices import FACT_KEY, fresh_candidates

    keyed = listings.withColumn("name_key", C.name_key(listings))
    totals = keyed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("name_key").isNull()).alias("errors"),
    )
    present = catalog.select(F.col("name").alias("name_key"), F.lit(True).alias("present")).distinct()
    names = keyed.where(F.col("name_key").isNotNull()).select("name_key").distinct().join(present, "name_key", "left")
    named = names.agg(
        F.struct(F.count("present").alias("existing"), F.count_if(F.col("present").isNull()).alias("new"))
    ).scalar()
    if fresh is None:
        fresh = fresh_candidates(listings, catalog, facts, markets)
    published = fresh.agg(F.struct(
        F.count_distinct(F.struct(*FACT_KEY)).alias("facts"),
        F.count_distinct(F.struct("source_id", "market")).alias("listings"),
    )).scalar()
    return totals.select(
        "total",
        named["new"].alias("new_products"),
        named["existing"].alias("existing_products"),
        published["listings"].alias("priced_listings"),
        (published["facts"] - published["listings"]).alias("history_facts"),
        "errors",
    )


__all__ = [
    "backfill_categories", "repair_categories", "apply_categories", "category_distribution",
    "unmatched_sample", "unmapped_values", "sync_summary", "migration_summary",
    "market_display_names",
]
