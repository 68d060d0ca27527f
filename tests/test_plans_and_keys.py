"""Result keys are unique, and plans avoid pairwise joins and Python."""

import pytest

from gondola.plans import jobs

# Columns that identify one result row of each job.
KEYS = {
    "extract_graphql_offers": ["page_seq", "position"],
    "extract_embedded_offers": ["page_seq", "position"],
    "extract_html_offers": ["page_seq", "position"],
    "extract_feed_offers": ["page_seq", "position"],
    "extract_listing_ids": ["page_seq", "position"],
    "extract_detail_offers": ["page_seq"],
    "listing_details": ["grid_page_seq", "position"],
    "flatten_category_tree": ["run_id", "category_slug", "subcategory_slug"],
    "expand_subcategories": ["run_id", "market", "category_key", "subcategory_id"],
    "shelf_categories": ["page_seq", "category_id"],
    "page_signatures": ["page_seq"],
    "trim_page_runs": ["page_seq"],
    "effective_prices": ["page_seq", "position"],
    "validate_offers": ["page_seq", "position"],
    "first_sku_per_category": ["run_id", "market", "category_key", "sku"],
    "canonical_offers": ["page_seq", "position"],
    "collect_market_offers": ["seq"],
    "labels_and_urls": ["category_key"],
    "upsert_links": ["url"],
    "normalize_names": ["name"],
    "repair_offer_text": ["name"],
    "validate_barcodes": ["ean"],
    "conform_dates": ["seq"],
    "collection_counts": ["market", "category", "subcategory", "level"],
    "price_change_points": ["seq"],
    "price_extremes": ["source_id", "market"],
    "merge_listings": ["source_id", "market"],
    "rebuild_listings": ["source_id", "market"],
    "nest_price_history": ["source_id", "market"],
    "attach_legacy_history": ["source_id", "market"],
    "migrate_legacy_history": ["source_id", "market"],
    "market_slice": ["source_id", "market"],
    "syncable_listings": ["source_id", "market"],
    "resolve_markets": ["market"],
    "resolve_products": ["source_id", "market"],
    "dedupe_product_names": ["name_key"],
    "upsert_products": ["product_id"],
    "insert_new_products": ["product_id"],
    "claim_barcodes": ["name_key"],
    "product_types": ["category", "category_id"],
    "latest_prices": ["product_id", "market_id"],
    "changed_prices": ["product_id", "market_id"],
    "daily_prices": ["product_id", "market_id", "day"],
    "unnest_price_facts": ["name_key", "market_id", "collected_at", "price"],
    "migrate_listings_to_gold": ["product_id", "market_id", "collected_at", "price"],
    "sync_market_catalog": ["product_id", "market_id"],
    "trigram_candidates": ["product_id_a", "product_id_b"],
    "top_candidates": ["product_id_a", "product_id_b"],
    "score_equivalents": ["product_id_a", "product_id_b"],
    "backfill_equivalents": ["product_id_a", "product_id_b"],
    "insert_equivalents": ["product_id_a", "product_id_b"],
    "incremental_equivalents": ["product_id_a", "product_id_b"],
    "backfill_categories": ["product_id"],
    "category_distribution": ["category_id"],
    "embedding_texts": ["product_id"],
    "embed_products": ["product_id"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_keys_are_unique(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "odd"))
    key = KEYS[name]
    assert df.count() == df.dropDuplicates(key).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_similarity_join_has_no_pairwise_join(spark, data_dir):
    plan = _plan(jobs.trigram_candidates(spark, str(data_dir / "sf0.01")))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "name", ["collect_market_offers", "merge_listings", "changed_prices", "migrate_listings_to_gold",
             "upsert_products", "backfill_equivalents", "repair_categories"],
)
def test_core_jobs_stay_on_the_jvm(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_are_pruned(spark, data_dir):
    plan = _plan(jobs.latest_prices(spark, str(data_dir / "sf0.01")))
    assert "ReadSchema: struct<product_id:string,market_id:int,price:decimal(12,2),collected_at:timestamp>" in plan
