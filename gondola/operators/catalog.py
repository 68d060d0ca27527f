"""Gold catalogue: publishable listings, product keys and catalogue upserts.

A *listing* is one market's SKU ``(source_id, market)``; a *product* is a
normalised name shared across markets, identified by the MD5 of that name.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola import schemas
from gondola.functions import rules, text
from gondola.operators.dimensions import market_display_names, with_market_id

GENERAL_CATEGORY = 9


def as_of_column(listings: DataFrame, as_of: datetime | str | Column | None) -> Column:
    """The reference instant of a run.

    Defaults to the latest collection time in the listing state, evaluated as
    a scalar subquery inside the plan.
    """
    if as_of is None:
        return listings.select(F.max("collected_at")).scalar()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def name_key(listings: DataFrame) -> Column:
    """``name_norm`` unless null or empty, else the raw name."""
    return text.first_present(F.col("name_norm"), F.col("name"))


def publishable(listings: DataFrame, as_of=None) -> DataFrame:
    """All listing columns plus the publishable key, price and time.

    price falls back to ``legacy_price`` when null or zero; time falls back to
    ``legacy_collected_at`` and then to ``as_of``. Listings with no key or no
    price are dropped.
    """
    as_of_col = as_of_column(listings, as_of)
    out = listings.withColumns(
        {
            "name_key": name_key(listings),
            "sync_price": F.coalesce(text.nonzero(F.col("price")), text.nonzero(F.col("legacy_price"))),
            "sync_time": F.coalesce(F.col("collected_at"), F.col("legacy_collected_at"), as_of_col),
        }
    )
    out = out.where(F.col("name_key").isNotNull() & F.col("sync_price").isNotNull())
    return out.withColumn("product_id", text.product_id_of(F.col("name_key")))


def syncable_listings(listings: DataFrame, as_of=None) -> DataFrame:
    return publishable(listings, as_of).select(
        "source_id", "market", "name_key", "product_id",
        F.col("sync_price").alias("price"), F.col("sync_time").alias("collected_at"),
    )


def resolve_products(listings: DataFrame, catalog: DataFrame, as_of=None) -> DataFrame:
    """Publishable listings that find a catalogue product by exact name."""
    products = catalog.select(F.col("name").alias("name_key"), "product_id")
    return (
        publishable(listings, as_of)
        .drop("product_id")
        .join(products, "name_key")
        .select(
            "source_id", "market", "product_id",
            F.col("sync_price").alias("price"), F.col("sync_time").alias("collected_at"),
        )
    )


def market_slice(listings: DataFrame, markets: DataFrame, market_key: str | None) -> DataFrame:
    """Listings whose market contains one of the key's names, ignoring case.

    The match is an unanchored, case-insensitive search, accents
    significant. The few display names become one alternation pattern, so
    the filter is a single pass with no join.
    """
    names = market_display_names(markets, market_key)
    pairs = names.orderBy("market").collect()
    if not pairs:
        return listings.where(F.lit(False)).withColumn("market_id", F.lit(None).cast("int"))
    market_id = None
    for row in pairs:
        hit = F.col("market").rlike("(?iu)" + _quote(row["market"]))
        market_id = F.when(hit, F.lit(row["market_id"])) if market_id is None else market_id.when(hit, F.lit(row["market_id"]))
    return listings.withColumn("market_id", market_id.cast("int")).where(F.col("market_id").isNotNull())


def _quote(value: str) -> str:
    return "\\Q" + value.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def recent_listings(listings: DataFrame, as_of=None) -> DataFrame:
    """Listings collected at or after ``as_of`` minus 24 hours."""
    as_of_col = as_of_column(listings, as_of)
    return listings.where(F.col("collected_at") >= as_of_col - F.expr("INTERVAL 24 HOURS"))


def dedupe_product_names(listings: DataFrame, markets: DataFrame, as_of=None) -> DataFrame:
    """One catalogue candidate per name key.

    The winner is the newest listing, then the lowest market id, then the
    lowest source id. It is a plain aggregation, so a name shared by very
    many listings is reduced map-side before the shuffle.
    """
    rows = with_market_id(publishable(listings, as_of), markets, "left")
    order = F.struct(
        (-F.unix_micros("sync_time")).alias("t"),
        F.coalesce(F.col("market_id"), F.lit(2**31 - 1)).alias("m"),
        F.col("source_id").alias("s"),
    )
    best = rows.groupBy("name_key").agg(
        F.min_by(
            F.struct("source_id", "market", "brand", "ean", "image_url", "category", "name"),
            order,
        ).alias("w")
    )
    return best.select(
        "name_key", "w.source_id", "w.market", "w.brand", "w.ean", "w.image_url", "w.category", "w.name"
    )


def catalog_candidates(dedup: DataFrame) -> DataFrame:
    """Catalogue rows proposed by deduplicated listings."""
    return dedup.select(
        F.col("name_key").alias("name"),
        F.col("brand"),
        text.valid_barcode(F.col("ean")).alias("barcode"),
        F.col("image_url"),
        # Classified like any listing: by the key of the winning listing's name.
        rules.classify_sync(text.normalize_name(F.col("name")), F.col("category")).alias("category_id"),
    )


def upsert_products(dedup: DataFrame, catalog: DataFrame) -> DataFrame:
    """The whole new catalogue after upserting candidates by name.

    New names get ``md5(name)``, active true and no type or embedding. For
    known names a candidate's non-null brand, barcode, image and category
    replace the stored ones; nulls never erase. Id, type and embedding are
    never changed.
    """
    cand = catalog_candidates(dedup).alias("c")
    cur = catalog.alias("p")
    joined = cur.join(cand, F.col("p.name") == F.col("c.name"), "full_outer")
    name = F.coalesce(F.col("p.name"), F.col("c.name"))
    has_candidate = F.col("c.name").isNotNull()

    def pick(field: str) -> Column:
        return F.coalesce(F.col(f"c.{field}"), F.col(f"p.{field}"))

    return joined.select(
        F.coalesce(F.col("p.product_id"), text.product_id_of(F.col("c.name"))).alias("product_id"),
        name.alias("name"),
        pick("brand").alias("brand"),
        pick("barcode").alias("barcode"),
        pick("image_url").alias("image_url"),
        pick("category_id").cast("int").alias("category_id"),
        F.col("p.product_type").alias("product_type"),
        F.when(has_candidate, F.lit(True)).otherwise(F.col("p.active")).alias("active"),
        F.col("p.embedding").alias("embedding"),
    )


def fill_brands(listings: DataFrame) -> DataFrame:
    return listings.select(
        "source_id", "market", text.fill_brand(F.col("brand"), F.col("name")).alias("brand_filled")
    )


def classify_sync(listings: DataFrame) -> DataFrame:
    return listings.select(
        "source_id", "market",
        rules.classify_sync(text.normalize_name(F.col("name")), F.col("category")).alias("category_id"),
    )


def classify_migration(listings: DataFrame) -> DataFrame:
    return listings.select(
        "source_id", "market",
        rules.classify_migration(F.col("name"), F.col("category")).alias("category_id"),
    )


def map_labels(listings: DataFrame, how: str) -> DataFrame:
    """Category id of each distinct shelf label (``'exact'`` or ``'contains'``)."""
    fn = rules.label_exact if how == "exact" else rules.label_contains
    labels = listings.select("category").distinct()
    return labels.select("category", fn(F.col("category")).alias("category_id"))


def new_product_rows(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """First listing (smallest market, source id) of each name not yet listed.

    Rows with an empty key are skipped; no price or known market is needed.
    """
    keyed = listings.withColumn("name_key", name_key(listings)).where(
        F.col("name_key").isNotNull()
    )
    first = keyed.groupBy("name_key").agg(
        F.min_by(
            F.struct("source_id", "market", "name", "brand", "ean", "image_url", "category"),
            F.struct("market", "source_id"),
        ).alias("w")
    )
    first = first.join(
        catalog.select(F.col("name").alias("name_key")), "name_key", "left_anti"
    )
    return first.select(
        "name_key", "w.source_id", "w.market", "w.name", "w.brand", "w.ean", "w.image_url", "w.category"
    )


def claim_barcodes(new_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """A new product keeps its valid barcode only when nobody holds it yet.

    Held means present in the catalogue, or claimed by a new product with a
    smaller name key. Resolved with one aggregation per barcode, never a
    pairwise comparison.
    """
    claims = new_rows.select("name_key", text.valid_barcode(F.col("ean")).alias("candidate"))
    # Products without a valid barcode claim nothing and are in no join.
    cand = claims.where(F.col("candidate").isNotNull())
    without = claims.where(F.col("candidate").isNull()).select("name_key", F.col("candidate").alias("barcode"))
    taken = catalog.where(F.col("barcode").isNotNull()).select(F.col("barcode").alias("candidate")).distinct()
    first_claim = (
        cand.join(taken, "candidate", "left_anti")
        .groupBy("candidate")
        .agg(F.min("name_key").alias("winner"))
    )
    return cand.join(first_claim, "candidate", "left").select(
        "name_key",
        F.when(F.col("winner") == F.col("name_key"), F.col("candidate")).alias("barcode"),
    ).unionByName(without)


def insert_new_products(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue rows created by the migration for unseen names."""
    new_rows = new_product_rows(listings, catalog)
    barcodes = claim_barcodes(new_rows, catalog)
    rows = new_rows.join(barcodes, "name_key", "left")
    category_id = rules.classify_migration(F.col("name"), F.col("category"))
    rows = rows.withColumn("category_id", category_id)
    return rows.select(
        text.product_id_of(F.col("name_key")).alias("product_id"),
        F.col("name_key").alias("name"),
        text.fill_brand(F.col("brand"), F.col("name")).alias("brand"),
        F.col("barcode"),
        F.when(~text.is_missing(F.col("image_url")), F.col("image_url")).alias("image_url"),
        F.col("category_id").cast("int").alias("category_id"),
        rules.product_type(F.col("category"), F.col("category_id")).alias("product_type"),
        F.lit(True).alias("active"),
        F.lit(None).cast(schemas.EMBEDDING).alias("embedding"),
    )


def product_types(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    new_rows = new_product_rows(listings, catalog)
    pairs = new_rows.select(
        "category", rules.classify_migration(F.col("name"), F.col("category")).alias("category_id")
    ).distinct()
    return pairs.select(
        "category", "category_id", rules.product_type(F.col("category"), F.col("category_id")).alias("product_type")
    )


def scan_pending_products(catalog: DataFrame, mode: str = "no_category", category_id: int | None = None) -> DataFrame:
    """Catalogue work lists for the repair and embedding jobs."""
    if mode == "no_category":
        return catalog.where(F.col("category_id").isNull())
    if mode == "no_embedding":
        return catalog.where(F.col("embedding").isNull())
    if mode == "category":
        return catalog.where(F.col("category_id") == F.lit(category_id))
    raise ValueError(f"unknown mode: {mode!r}")
