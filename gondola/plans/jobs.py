"""Named jobs over a lake folder: each takes (spark, base) and returns a DataFrame.

``base`` is a folder holding the lake's Parquet tables
(``landed_pages.parquet``, ``offer_log.parquet``, ...). Every job reads the
tables it needs with their declared schemas and returns the lazy result; the
writers in :mod:`gondola.plans.runs` persist them. Run parameters (the
reference instant, a market key, a threshold) have defaults here and are
plain arguments of the operators underneath:

* ``as_of`` defaults to the latest collection time in the listing state;
* the market key defaults to :data:`DEFAULT_MARKET_KEY`;
* similarity uses the threshold 0.3 and 20 candidates per product.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola import session as S
from gondola.functions import rules, text
from gondola.operators import baskets, collection, families, forecast, leaders, predict, renames, semantic
from gondola.operators import listings as LR
from gondola.operators import catalog as C
from gondola.operators import dimensions as D
from gondola.operators import embed as E
from gondola.operators import history as H
from gondola.operators import matching as M
from gondola.operators import offers as O
from gondola.operators import prices as PR
from gondola.operators import reports as R
from gondola.sources import pages as P
from gondola.sources import records
from gondola.sources.tables import read_table, scan_listings as _scan_listings, table_path

DEFAULT_MARKET_KEY = "precocerto"
DEFAULT_LINK_BASE = ""


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    S.configure(spark)
    return read_table(spark, base, name)


# ----------------------------------------------------------------- pages


def extract_graphql_offers(spark, base):
    return P.extract_graphql_offers(_t(spark, base, "landed_pages")).drop("_unparsable")


def extract_embedded_offers(spark, base):
    return P.extract_embedded_offers(_t(spark, base, "landed_pages"))


def extract_html_offers(spark, base):
    return P.extract_html_offers(_t(spark, base, "landed_pages")).drop("_unparsable")


def preceding_images(spark, base):
    return P.preceding_images(_t(spark, base, "landed_pages"))


def extract_feed_offers(spark, base):
    return P.extract_feed_offers(_t(spark, base, "landed_pages")).drop("_unparsable")


def extract_listing_ids(spark, base):
    return P.extract_listing_ids(_t(spark, base, "landed_pages")).drop("market")


def extract_detail_offers(spark, base):
    return P.extract_detail_offers(_t(spark, base, "landed_pages")).drop("market", "fetched_at")


def listing_details(spark, base):
    return P.listing_details(_t(spark, base, "landed_pages"))


def flatten_category_tree(spark, base):
    return P.flatten_category_tree(_t(spark, base, "landed_pages"))


def expand_subcategories(spark, base):
    return P.expand_subcategories(_t(spark, base, "landed_pages"))


def shelf_categories(spark, base):
    return P.shelf_categories(_t(spark, base, "landed_pages"))


def page_signatures(spark, base):
    return records.page_signatures(_t(spark, base, "landed_pages"))


def trim_page_runs(spark, base):
    return O.trim_page_runs(_t(spark, base, "landed_pages"))


def effective_prices(spark, base):
    return O.effective_prices(_t(spark, base, "landed_pages"))


def validate_offers(spark, base):
    return O.validate_offers(_t(spark, base, "landed_pages"))


def first_sku_per_category(spark, base):
    landed = _t(spark, base, "landed_pages")
    accepted = O.validated_offers(O.raw_offers(landed)).where(F.col("reason").isNull())
    return O.first_sku_per_category(accepted)


def canonical_offers(spark, base):
    return O.canonical_offers(_t(spark, base, "landed_pages"))


def collect_market_offers(spark, base, run_id: str | None = None):
    offers, _ = O.collect_offers(_t(spark, base, "landed_pages"), run_id)
    return offers


def labels_and_urls(spark, base):
    keys = _t(spark, base, "landed_pages").select("category_key").distinct()
    return keys.select(
        "category_key",
        text.slug_label(F.col("category_key")).alias("label"),
        text.last_segment(F.col("category_key")).alias("last_segment"),
    )


def extract_product_links(spark, base):
    return P.extract_product_links(_t(spark, base, "landed_pages"), "card", DEFAULT_LINK_BASE, limit=3000)


def upsert_links(spark, base):
    return P.upsert_links(extract_product_links(spark, base))


def collect_product_links(spark, base):
    return upsert_links(spark, base)


# ------------------------------------------------------------ offer text


def normalize_names(spark, base):
    names = _t(spark, base, "offer_log").select("name").distinct()
    return names.select("name", text.normalize_name(F.col("name")).alias("name_norm"))


def repair_offer_text(spark, base):
    names = _t(spark, base, "offer_log").select("name").distinct()
    return names.select("name", text.repair_mojibake(F.col("name")).alias("repaired"))


def validate_barcodes(spark, base):
    eans = _t(spark, base, "offer_log").select("ean").distinct()
    return eans.select("ean", text.valid_barcode(F.col("ean")).alias("barcode"))


def conform_dates(spark, base):
    legacy = _t(spark, base, "legacy_prices")
    return legacy.select("seq", text.day_of_text(F.col("observed")).alias("day"))


def collection_counts(spark, base, run_id: str | None = None):
    return O.collection_counts(_t(spark, base, "offer_log"), run_id)


# ------------------------------------------------------------ listing state


def scan_listings(spark, base):
    S.configure(spark)
    return _scan_listings(
        spark, table_path(base, "listing_state"),
        ["source_id", "market", "history", "price", "legacy_price"],
    )


def price_change_points(spark, base):
    return H.price_change_points(_t(spark, base, "offer_log"))


def price_extremes(spark, base):
    return H.price_extremes(_t(spark, base, "listing_state"), _t(spark, base, "offer_log"))


def merge_listings(spark, base):
    return H.merge_listings(_t(spark, base, "listing_state"), _t(spark, base, "offer_log"))


def rebuild_listings(spark, base):
    return H.rebuild_listings(_t(spark, base, "offer_log")).select(
        "source_id", "market", "name", "name_norm", "price", "collected_at",
        "history", "n_points", "min_price", "max_price",
    )


def nest_price_history(spark, base):
    return H.nest_price_history(_t(spark, base, "legacy_prices"))


def attach_legacy_history(spark, base):
    return H.attach_legacy_history(_t(spark, base, "listing_state"), _t(spark, base, "legacy_prices"))


def _as_of(spark, base):
    return C.as_of_column(_t(spark, base, "listing_state"), None)


def upgrade_legacy_listings(spark, base):
    migrated = migrate_legacy_history(spark, base)
    return migrated.select(
        "source_id", "market", "price", "collected_at", "legacy_price", "legacy_collected_at"
    )


def migrate_legacy_history(spark, base):
    state = _t(spark, base, "listing_state")
    migrated = H.migrate_legacy_history(state, _t(spark, base, "legacy_prices"), _as_of(spark, base))
    return migrated.select(
        "source_id", "market", "history", "n_points", "min_price", "max_price",
        "price", "collected_at", "legacy_price", "legacy_collected_at",
    )


def history_coverage(spark, base):
    return H.history_coverage(_t(spark, base, "listing_state"), _t(spark, base, "legacy_prices"))


def purge_obsolete_listings(spark, base):
    kept = H.purge_obsolete_listings(_t(spark, base, "listing_state"))
    return kept.select("source_id", "market", "history", "n_points")


# ------------------------------------------------------------ catalogue


def market_slice(spark, base, market_key: str = DEFAULT_MARKET_KEY):
    sliced = C.market_slice(_t(spark, base, "listing_state"), _t(spark, base, "market_names"), market_key)
    return sliced.select("source_id", "market", "market_id")


def recent_listings(spark, base):
    return C.recent_listings(_t(spark, base, "listing_state")).select(
        "source_id", "market", "collected_at", "price"
    )


def syncable_listings(spark, base):
    return C.syncable_listings(_t(spark, base, "listing_state"))


def resolve_markets(spark, base):
    return D.resolve_markets(_t(spark, base, "listing_state"), _t(spark, base, "market_names"))


def resolve_products(spark, base):
    return C.resolve_products(_t(spark, base, "listing_state"), _t(spark, base, "product_catalog"))


def fill_brands(spark, base):
    return C.fill_brands(_t(spark, base, "listing_state"))


def map_labels_exact(spark, base):
    return C.map_labels(_t(spark, base, "listing_state"), "exact")


def map_labels_contains(spark, base):
    return C.map_labels(_t(spark, base, "listing_state"), "contains")


def classify_sync(spark, base):
    return C.classify_sync(_t(spark, base, "listing_state"))


def classify_migration(spark, base):
    return C.classify_migration(_t(spark, base, "listing_state"))


def _classify_repair(spark, base, profile):
    cat = _t(spark, base, "product_catalog")
    return cat.select("product_id", rules.classify_repair(F.col("name"), profile).alias("category_id"))


def classify_repair_v1(spark, base):
    return _classify_repair(spark, base, "v1")


def classify_repair_v2(spark, base):
    return _classify_repair(spark, base, "v2")


def backfill_categories(spark, base, profile: str = "v2"):
    return R.backfill_categories(_t(spark, base, "product_catalog"), profile)


def repair_categories(spark, base, profile: str = "v2"):
    return R.repair_categories(_t(spark, base, "product_catalog"), profile)


def category_distribution(spark, base, profile: str = "v2"):
    return R.category_distribution(
        _t(spark, base, "product_catalog"), _t(spark, base, "category_names"), profile
    )


def unmatched_sample(spark, base, profile: str = "v2"):
    return R.unmatched_sample(_t(spark, base, "product_catalog"), profile)


def scan_pending_products(spark, base, mode: str = "no_category", category_id: int | None = None):
    rows = C.scan_pending_products(_t(spark, base, "product_catalog"), mode, category_id)
    return rows.select("product_id", "name", "brand", "category_id")


def dedupe_product_names(spark, base):
    d = C.dedupe_product_names(_t(spark, base, "listing_state"), _t(spark, base, "market_names"))
    return d.drop("name")


def upsert_products(spark, base):
    listings = _t(spark, base, "listing_state")
    dedup = C.dedupe_product_names(listings, _t(spark, base, "market_names"))
    return C.upsert_products(dedup, _t(spark, base, "product_catalog"))


def insert_new_products(spark, base):
    return C.insert_new_products(_t(spark, base, "listing_state"), _t(spark, base, "product_catalog"))


def claim_barcodes(spark, base):
    listings, cat = _t(spark, base, "listing_state"), _t(spark, base, "product_catalog")
    return C.claim_barcodes(C.new_product_rows(listings, cat), cat)


def product_types(spark, base):
    return C.product_types(_t(spark, base, "listing_state"), _t(spark, base, "product_catalog"))


def unmapped_values(spark, base):
    return R.unmapped_values(
        _t(spark, base, "listing_state"), _t(spark, base, "product_catalog"), _t(spark, base, "market_names")
    )


# ------------------------------------------------------------ price facts


def latest_prices(spark, base):
    return PR.latest_prices(_t(spark, base, "price_facts"))


def changed_prices(spark, base):
    return PR.changed_prices(
        _t(spark, base, "listing_state"), _t(spark, base, "price_facts"), _t(spark, base, "market_names")
    )


def daily_prices(spark, base):
    return PR.daily_prices(
        _t(spark, base, "listing_state"), _t(spark, base, "product_catalog"),
        _t(spark, base, "price_facts"), _t(spark, base, "market_names"),
    )


def daily_price_sync(spark, base):
    return daily_prices(spark, base).drop("day")


def unnest_price_facts(spark, base):
    return PR.unnested_facts(_t(spark, base, "listing_state"), _t(spark, base, "market_names"))


def migrate_listings_to_gold(spark, base):
    return PR.migration_facts(
        _t(spark, base, "listing_state"), _t(spark, base, "product_catalog"),
        _t(spark, base, "price_facts"), _t(spark, base, "market_names"),
    )


def append_prices(spark, base):
    facts = _t(spark, base, "price_facts")
    return PR.append_prices(changed_prices(spark, base), facts)


def sync_market_catalog(spark, base, market_key: str = DEFAULT_MARKET_KEY):
    return PR.market_changed_prices(
        _t(spark, base, "listing_state"), _t(spark, base, "price_facts"),
        _t(spark, base, "market_names"), market_key,
    )


def sync_summary(spark, base, market_key: str = DEFAULT_MARKET_KEY):
    return R.sync_summary(
        _t(spark, base, "listing_state"), _t(spark, base, "price_facts"),
        _t(spark, base, "market_names"), market_key,
    )


def migration_summary(spark, base):
    return R.migration_summary(
        _t(spark, base, "listing_state"), _t(spark, base, "product_catalog"),
        _t(spark, base, "price_facts"), _t(spark, base, "market_names"),
    )


# ------------------------------------------------------------ equivalents


def trigram_candidates(spark, base):
    return M.trigram_candidates(_t(spark, base, "product_catalog"))


def top_candidates(spark, base):
    return M.top_candidates(_t(spark, base, "product_catalog"))


def score_equivalents(spark, base):
    cat = _t(spark, base, "product_catalog")
    return M.score_equivalents(M.top_candidates(cat), cat)


def backfill_equivalents(spark, base):
    return M.backfill_equivalents(_t(spark, base, "product_catalog"), _t(spark, base, "equivalent_edges"))


def insert_equivalents(spark, base):
    edges = _t(spark, base, "equivalent_edges")
    return M.insert_equivalents(score_equivalents(spark, base), edges)


def incremental_equivalents(spark, base):
    return M.incremental_equivalents(_t(spark, base, "product_catalog"), _t(spark, base, "equivalent_edges"))


# ------------------------------------------------------------ embeddings


def embedding_texts(spark, base):
    return E.embedding_texts(_t(spark, base, "product_catalog"))


def embed_products(spark, base):
    return E.embed_products(_t(spark, base, "product_catalog"))


# ------------------------------------------------------------ reference SQL

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Independent SQL (DuckDB dialect) stating the result of some jobs.

    Each file in ``sql/`` is named after the job whose result it states,
    with the job's default parameters; the tests compare the two.
    """
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}


# ------------------------------------------------------------ comparison


def market_price_spread(spark, base):
    from gondola.operators import comparison

    return comparison.market_price_spread(_t(spark, base, "price_facts"))


def cheapest_equivalents(spark, base):
    from gondola.operators import comparison

    return comparison.cheapest_equivalents(_t(spark, base, "equivalent_edges"), _t(spark, base, "price_facts"))


def price_change_report(spark, base):
    from gondola.operators import comparison

    return comparison.price_change_report(_t(spark, base, "price_facts"))


def category_price_index(spark, base):
    from gondola.operators import comparison

    return comparison.category_price_index(
        _t(spark, base, "price_facts"), _t(spark, base, "product_catalog"), _t(spark, base, "market_names")
    )


# ------------------------------------------------------------ listings and families


def listing_availability(spark, base):
    return LR.listing_availability(_t(spark, base, "offer_log"))


def audit_discounts(spark, base):
    return LR.audit_discounts(_t(spark, base, "offer_log"))


def unit_prices(spark, base):
    return LR.unit_prices(_t(spark, base, "listing_state"))


def product_families(spark, base, min_score: float = families.MIN_SCORE):
    return families.product_families(
        _t(spark, base, "product_catalog"), _t(spark, base, "equivalent_edges"), _t(spark, base, "listing_state"), min_score
    )


def predict_categories(spark, base):
    return predict.predict_categories(_t(spark, base, "product_catalog"))


def semantic_equivalents(spark, base):
    return semantic.semantic_equivalents(_t(spark, base, "product_catalog"))


# ------------------------------------------------------------ runs, baskets and names


def collection_shortfalls(spark, base):
    return collection.collection_shortfalls(_t(spark, base, "offer_log"))


def basket_cost(spark, base, size: int = baskets.BASKET_SIZE):
    return baskets.basket_cost(_t(spark, base, "offer_log"), _t(spark, base, "market_names"), size)


def price_leaders(spark, base):
    return leaders.price_leaders(_t(spark, base, "price_facts"), product_families(spark, base), _t(spark, base, "market_names"))


def renamed_products(spark, base):
    return renames.renamed_products(
        _t(spark, base, "product_catalog"), _t(spark, base, "listing_state"), _t(spark, base, "offer_log"))


def forecast_prices(spark, base):
    return forecast.forecast_prices(_t(spark, base, "offer_log"))
