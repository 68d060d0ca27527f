"""Gold price facts: latest price, changed prices, daily prices, unnesting.

Every reduction here is an aggregation (``min``/``max`` of an ordering
struct), so Spark combines map-side and a hot product or market never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola import schemas
from gondola.functions import text
from gondola.operators.catalog import as_of_column, name_key, publishable, recent_listings
from gondola.operators.dimensions import with_market_id

DATA_SOURCE = "scraping"
FACT_KEY = ["product_id", "market_id", "collected_at", "price"]


def as_facts(df: DataFrame) -> DataFrame:
    """Conform candidate rows to the fact schema with the constant fields."""
    return df.select(
        "product_id",
        F.col("market_id").cast("int").alias("market_id"),
        F.col("price").cast(schemas.MONEY).alias("price"),
        "collected_at",
        F.lit(DATA_SOURCE).alias("data_source"),
        F.lit(False).alias("promo"),
    )


def latest_prices(facts: DataFrame, market_id: int | None = None) -> DataFrame:
    """Latest fact per (product, market): newest time, then lowest price."""
    if market_id is not None:
        facts = facts.where(F.col("market_id") == market_id)
    best = facts.groupBy("product_id", "market_id").agg(
        F.max(F.struct(F.col("collected_at"), (-F.col("price")).alias("neg_price"))).alias("b")
    )
    return best.select(
        "product_id", "market_id",
        (-F.col("b.neg_price")).cast(schemas.MONEY).alias("price"),
        F.col("b.collected_at").alias("collected_at"),
    )


def update_latest_prices(latest: DataFrame, added: DataFrame) -> DataFrame:
    """The latest prices once the facts ``added`` are published.

    Equals :func:`latest_prices` over all facts, late ones included, but reads
    only one row per product and market besides the new facts.
    """
    columns = ["product_id", "market_id", "price", "collected_at"]
    return latest_prices(latest.select(*columns).unionByName(added.select(*columns)))


def sync_candidates(listings: DataFrame, markets: DataFrame | None = None, as_of=None) -> DataFrame:
    """One candidate price per (product, market) from publishable listings.

    ``listings`` either carry ``market_id`` already (a market slice) or get
    it from ``markets``; unknown markets are skipped. The winner is the
    newest listing, then the lowest price, then the lowest source id. It is
    a plain aggregation, so a hot product is reduced map-side.
    """
    rows = publishable(listings, as_of)
    if markets is not None:
        rows = with_market_id(rows, markets, "inner")
    best = rows.groupBy("product_id", "market_id").agg(
        F.min(
            F.struct(
                (-F.unix_micros("sync_time")).alias("t"),
                F.col("sync_price").alias("price"),
                F.col("source_id").alias("source_id"),
                F.col("sync_time").alias("collected_at"),
            )
        ).alias("b")
    )
    return best.select("product_id", "market_id", "b.price", "b.collected_at", "b.source_id")


def _emit_changes(cand: DataFrame, facts: DataFrame) -> DataFrame:
    latest = latest_prices(facts).select(
        "product_id", "market_id",
        F.col("price").alias("last_price"), F.col("collected_at").alias("last_time"),
    )
    joined = cand.join(latest, ["product_id", "market_id"], "left")
    emit = F.col("last_price").isNull() | (
        (F.col("price") != F.col("last_price")) & (F.col("collected_at") > F.col("last_time"))
    )
    return as_facts(joined.where(emit))


def changed_prices(
    listings: DataFrame, facts: DataFrame, markets: DataFrame, as_of=None
) -> DataFrame:
    """New facts where a product's price in a market moved.

    A candidate is emitted when the pair has no published fact, or when its
    price differs from the latest fact and it is newer than that fact.
    """
    return _emit_changes(sync_candidates(listings, markets, as_of), facts)


def market_changed_prices(
    listings: DataFrame, facts: DataFrame, markets: DataFrame, market_key: str, as_of=None
) -> DataFrame:
    """Changed prices of one market's slice, with the key's market id."""
    from gondola.operators.catalog import market_slice

    # One instant for every market, whatever its newest listing.
    as_of = as_of_column(listings, as_of)
    sliced = market_slice(listings, markets, market_key)
    # A market has one id; as a literal it prunes the partitions of the facts.
    ids = [r[0] for r in markets.where(F.col("market_key") == market_key).select("market_id").distinct().collect()]
    market_facts = facts.where(F.col("market_id").isin(ids))
    return _emit_changes(sync_candidates(sliced, None, as_of), market_facts)


def daily_prices(
    listings: DataFrame, catalog: DataFrame, facts: DataFrame, markets: DataFrame, as_of=None
) -> DataFrame:
    """First price per product, market and day of recent listings.

    Emitted unless that day already holds a fact; unchanged prices are
    emitted too. Days are compared whole. Of the facts, only those of the
    recent days are read.
    """
    as_of_col = as_of_column(listings, as_of)
    recent = recent_listings(listings, as_of_col).where(
        F.col("price").isNotNull() & (F.col("price") != 0)
    )
    products = catalog.select(F.col("name").alias("name_key"), "product_id")
    rows = with_market_id(recent.withColumn("name_key", name_key(recent)), markets, "inner")
    rows = rows.join(products, "name_key").withColumn("day", F.to_date("collected_at"))
    best = rows.groupBy("product_id", "market_id", "day").agg(
        F.min(F.struct("collected_at", "price", "source_id")).alias("b")
    )
    first_day = F.date_trunc("day", as_of_col - F.expr("INTERVAL 24 HOURS"))
    facts = facts.where(F.col("collected_at") >= first_day)
    have = facts.select("product_id", "market_id", F.to_date("collected_at").alias("day")).distinct()
    fresh = best.join(have, ["product_id", "market_id", "day"], "left_anti")
    return fresh.select(
        "product_id", F.col("market_id").cast("int"), "day",
        F.col("b.price").alias("price"), F.col("b.collected_at").alias("collected_at"),
        F.lit(DATA_SOURCE).alias("data_source"), F.lit(False).alias("promo"),
    )


def unnest_price_facts(listings: DataFrame, markets: DataFrame) -> DataFrame:
    """Candidate facts of every listing: current price plus other-day history.

    History entries become facts at midnight of their day; those on the day
    of the current collection, or priced zero, are left out.
    """
    rows = with_market_id(listings, markets, "inner").withColumn("name_key", name_key(listings))
    current = rows.where(F.col("price").isNotNull() & (F.col("price") != 0)).select(
        "name_key", "market_id", "collected_at", "price", "source_id", "market"
    )
    current_day = F.to_date("collected_at")
    past = (
        rows.select(
            "name_key", "market_id", "source_id", "market",
            F.explode(
                F.filter(
                    F.coalesce(F.col("history"), F.array().cast(schemas.HISTORY)),
                    lambda h: (h["price"] != 0) & ~h["day"].eqNullSafe(current_day),
                )
            ).alias("h"),
        )
        .select(
            "name_key", "market_id",
            F.col("h.day").cast("timestamp").alias("collected_at"),
            F.col("h.price").alias("price"),
            "source_id", "market",
        )
    )
    return current.unionByName(past)


def unnested_facts(listings: DataFrame, markets: DataFrame) -> DataFrame:
    """Distinct (name key, market, time, price) candidates."""
    return unnest_price_facts(listings, markets).select(
        "name_key", F.col("market_id").cast("int"), "collected_at", "price"
    ).distinct()


def new_facts(candidates: DataFrame, facts: DataFrame) -> DataFrame:
    """Distinct candidate facts not already published (rerun-safe)."""
    keyed = candidates.select(*FACT_KEY).distinct()
    have = facts.select(*FACT_KEY)
    return as_facts(keyed.join(have, FACT_KEY, "left_anti"))


def append_prices(candidates: DataFrame, facts: DataFrame) -> DataFrame:
    """The full new fact table: existing rows plus new distinct candidates."""
    existing = facts.select(*schemas.FACT_COLUMNS)
    return existing.unionByName(new_facts(candidates, facts))


def products_after_insert(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """(name_key, product_id) of the catalogue once unseen names are inserted.

    The migration inserts the products of unseen names before it publishes
    prices, so every listing with a name key finds its product; new ids are
    the MD5 of the name, as the insert gives them.
    """
    known = catalog.select(F.col("name").alias("name_key"), "product_id")
    keys = listings.select(name_key(listings).alias("name_key")).where(F.col("name_key").isNotNull())
    new = keys.distinct().join(known, "name_key", "left_anti").select(
        "name_key", text.product_id_of(F.col("name_key")).alias("product_id")
    )
    return known.unionByName(new)


def migration_candidates(listings: DataFrame, catalog: DataFrame, markets: DataFrame) -> DataFrame:
    """Unnested candidate facts of every listing, resolved against the
    catalogue after the migration's product insert."""
    cand = unnest_price_facts(listings, markets)
    return cand.join(products_after_insert(listings, catalog), "name_key")


def fresh_candidates(
    listings: DataFrame, catalog: DataFrame, facts: DataFrame, markets: DataFrame
) -> DataFrame:
    """The migration's candidates that are not published yet, with the listings they come from."""
    return migration_candidates(listings, catalog, markets).join(facts.select(*FACT_KEY), FACT_KEY, "left_anti")


def migration_facts(
    listings: DataFrame, catalog: DataFrame, facts: DataFrame, markets: DataFrame
) -> DataFrame:
    """Unnested facts of resolvable listings minus those already present."""
    return new_facts(migration_candidates(listings, catalog, markets), facts)
