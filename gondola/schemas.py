"""Declared schemas of every table the engine reads or writes.

Nothing is inferred: readers pass these to ``spark.read.schema``, so a column
missing from older files reads as null instead of failing or being guessed.
Money is ``DECIMAL(12,2)``; timestamps are wall-clock values read in a UTC
session.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

HISTORY_ENTRY = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("price", MONEY)]
)
HISTORY = T.ArrayType(HISTORY_ENTRY)

EMBEDDING = T.ArrayType(T.FloatType())


def _struct(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[kind.strip()]))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "money": MONEY,
    "history": HISTORY,
    "embedding": EMBEDDING,
}

OFFER_COLUMNS = (
    "source_id string, market string, branch string, ean string, name string, "
    "brand string, category string, subcategory string, price money, "
    "list_price money, image_url string, product_url string, is_kg int, "
    "status string, collected_at timestamp"
)

LANDED_PAGES = _struct(
    "page_seq bigint, run_id string, market string, branch string, format string, "
    "category string, category_key string, subcategory string, request_key string, "
    "page_no int, http_status int, fetched_at timestamp, body string"
)

OFFER_LOG = _struct("seq bigint, run_id string, " + OFFER_COLUMNS)

LISTING_STATE = _struct(
    OFFER_COLUMNS.replace("brand string", "name_norm string, brand string")
    + ", history history, n_points bigint, min_price money, max_price money, "
    "legacy_price money, legacy_collected_at timestamp"
)

# Column order of a listing state row, as written by merges and migrations.
LISTING_COLUMNS = [
    "source_id", "market", "branch", "ean", "name", "name_norm", "brand",
    "category", "subcategory", "price", "list_price", "image_url",
    "product_url", "is_kg", "status", "collected_at", "history", "n_points",
    "min_price", "max_price", "legacy_price", "legacy_collected_at",
]

LEGACY_PRICES = _struct(
    "seq bigint, source_id string, market string, observed string, price money"
)

PRODUCT_CATALOG = _struct(
    "product_id string, name string, brand string, barcode string, "
    "image_url string, category_id int, product_type string, active boolean, "
    "embedding embedding"
)
CATALOG_COLUMNS = [f.name for f in PRODUCT_CATALOG.fields]

PRICE_FACTS = _struct(
    "product_id string, market_id int, price money, collected_at timestamp, "
    "data_source string, promo boolean"
)
FACT_COLUMNS = [f.name for f in PRICE_FACTS.fields]

EQUIVALENT_EDGES = _struct(
    "product_id_a string, product_id_b string, score double, method string"
)
EDGE_COLUMNS = [f.name for f in EQUIVALENT_EDGES.fields]

MARKET_NAMES = _struct("market_key string, market string, market_id int")

CATEGORY_NAMES = _struct("category_id int, name string")

LINKS = _struct("url string, name string, category string, seq bigint")

TABLES = {
    "landed_pages": LANDED_PAGES,
    "offer_log": OFFER_LOG,
    "listing_state": LISTING_STATE,
    "legacy_prices": LEGACY_PRICES,
    "product_catalog": PRODUCT_CATALOG,
    "price_facts": PRICE_FACTS,
    "equivalent_edges": EQUIVALENT_EDGES,
    "market_names": MARKET_NAMES,
    "category_names": CATEGORY_NAMES,
}
