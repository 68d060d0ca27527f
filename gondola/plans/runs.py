"""Runs that persist results: snapshots, appends, quarantine and reports.

Every run reads its inputs by path, computes with the operators and writes
to paths the caller names. State tables are written as new snapshots (never
over the input being read); fact and edge tables are appended, and appends
anti-join what is already there, so a rerun adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gondola import schemas
from gondola import session as S
from gondola.operators import catalog as C
from gondola.operators import history as H
from gondola.operators import matching as M
from gondola.operators import offers as O
from gondola.operators import prices as PR
from gondola.operators import forecast, predict
from gondola.operators import reports as R
from gondola.sources import tables as T
from gondola.streaming.buckets import START, BucketedTable


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def collect_market_offers(
    spark: SparkSession,
    landed_path: str,
    offers_path: str,
    quarantine_path: str,
    run_id: str | None = None,
    ingested_path: str | None = None,
    **url_bases: str,
) -> None:
    """Append one run's canonical offers and quarantine its rejected records.

    Offers whose ``seq`` is already in the offer table are skipped, so a rerun
    adds nothing. With ``ingested_path``, pages listed there are not read
    again, and the pages of this run are listed once everything is appended,
    those without offers included.
    """
    S.configure(spark)
    landed = spark.read.schema(schemas.LANDED_PAGES).parquet(landed_path)
    done = None
    if ingested_path:
        done = _read_or_empty(spark, ingested_path, "page_seq bigint").select("page_seq").distinct()
    offers, quarantine = O.collect_offers(landed, run_id, done=done, **url_bases)
    have = _read_or_empty(spark, offers_path, schemas.OFFER_LOG).select("seq")
    fresh = offers.join(have, "seq", "left_anti")
    T.append_to(fresh, offers_path, ["market"])
    seen = _read_or_empty(
        spark, quarantine_path, "page_seq bigint, position int, format string, source_id string, reason string"
    ).select("page_seq", "position")
    T.append_to(quarantine.join(seen, ["page_seq", "position"], "left_anti"), quarantine_path)
    if done is not None:
        pages = landed if run_id is None else landed.where(F.col("run_id") == run_id)
        T.append_to(S.materialize(pages.select("page_seq").join(done, "page_seq", "left_anti")), ingested_path)


def merge_listings(spark: SparkSession, state_path: str, offers_path: str, new_state_path: str) -> None:
    """Write the merged listing state as a new snapshot, partitioned by market."""
    S.configure(spark)
    state = spark.read.schema(schemas.LISTING_STATE).parquet(state_path)
    offers = spark.read.schema(schemas.OFFER_LOG).parquet(offers_path)
    T.write_snapshot(H.merge_listings(state, offers), new_state_path, ["market"])


def rebuild_listings(spark: SparkSession, offers_path: str, new_state_path: str) -> None:
    S.configure(spark)
    offers = spark.read.schema(schemas.OFFER_LOG).parquet(offers_path)
    T.write_snapshot(H.rebuild_listings(offers), new_state_path, ["market"])


def purge_obsolete_listings(spark: SparkSession, state_path: str, new_state_path: str) -> None:
    S.configure(spark)
    state = spark.read.schema(schemas.LISTING_STATE).parquet(state_path)
    T.write_snapshot(H.purge_obsolete_listings(state), new_state_path, ["market"])


def migrate_legacy_history(
    spark: SparkSession, state_path: str, legacy_path: str, new_state_path: str, coverage_path: str, as_of=None
) -> None:
    """Embed legacy series into legacy listings; write the state and coverage."""
    S.configure(spark)
    state = spark.read.schema(schemas.LISTING_STATE).parquet(state_path)
    legacy = spark.read.schema(schemas.LEGACY_PRICES).parquet(legacy_path)
    migrated = H.migrate_legacy_history(state, legacy, C.as_of_column(state, as_of))
    T.write_snapshot(H.apply_migration(state, migrated), new_state_path, ["market"])
    written = spark.read.schema(schemas.LISTING_STATE).parquet(new_state_path)
    T.write_snapshot(H.history_coverage(written, legacy), coverage_path)


def latest_table(spark: SparkSession, latest_path: str, facts: DataFrame) -> BucketedTable:
    """The kept table of latest prices, one row per product and market.

    It begins with the latest of ``facts`` and is then updated by every append,
    which reads and rewrites only the buckets of the products it touches. One
    run at a time may update it: markets that are synced side by side need a
    table each.
    """
    schema = StructType([schemas.PRICE_FACTS[c] for c in ["product_id", "market_id", "price", "collected_at"]])
    table = BucketedTable(spark, latest_path, schema, ["product_id", "market_id"])
    if table.next_batch() == START:
        table.start(PR.latest_prices(facts).select(*schema.names))
    return table


def append_facts(
    spark: SparkSession, candidates: DataFrame, facts_path: str, latest_path: str | None = None
) -> DataFrame:
    """Append distinct candidate facts not yet present; returns what was added.

    With ``latest_path`` the latest prices kept there follow. They are updated
    from all candidates, present ones included: should a run break off between
    the two writes, its repetition adds no fact but mends the latest prices.
    """
    facts = spark.read.schema(schemas.PRICE_FACTS).parquet(facts_path)
    if latest_path is None:
        added = S.materialize(PR.new_facts(candidates, facts))
        T.append_to(added, facts_path, ["market_id"])
        return added
    latest = latest_table(spark, latest_path, facts)
    candidates = S.materialize(PR.as_facts(candidates))
    added = S.materialize(PR.new_facts(candidates, facts))
    T.append_to(added, facts_path, ["market_id"])
    batch = latest.next_batch()
    known = latest.read_beside(candidates, batch)
    latest.commit(batch, PR.update_latest_prices(known, candidates).select(*latest.schema.names))
    return added


@dataclass
class SyncPaths:
    listings: str
    catalog: str
    facts: str
    markets: str
    edges: str
    new_catalog: str
    summary: str
    latest: str | None = None


def sync_market_catalog(spark: SparkSession, paths: SyncPaths, market_key: str, as_of=None) -> DataFrame:
    """Publish one market: upsert the catalogue, append changed facts, match new products.

    An unknown market key raises before anything is written. With
    ``paths.latest``, prices are compared with the latest ones kept there, and
    not with all facts. Returns the facts appended.
    """
    S.configure(spark)
    listings = spark.read.schema(schemas.LISTING_STATE).parquet(paths.listings)
    catalog = spark.read.schema(schemas.PRODUCT_CATALOG).parquet(paths.catalog)
    markets = spark.read.schema(schemas.MARKET_NAMES).parquet(paths.markets)
    facts = spark.read.schema(schemas.PRICE_FACTS).parquet(paths.facts)
    as_of = C.as_of_column(listings, as_of)
    sliced = C.market_slice(listings, markets, market_key).drop("market_id")
    dedup = C.dedupe_product_names(sliced, markets, as_of)
    T.write_snapshot(C.upsert_products(dedup, catalog), paths.new_catalog)
    published = latest_table(spark, paths.latest, facts).read() if paths.latest else facts
    changed = PR.market_changed_prices(listings, published, markets, market_key, as_of)
    added = append_facts(spark, changed, paths.facts, paths.latest)
    summary = R.sync_summary(listings, facts, markets, market_key, as_of, added)
    new_catalog = spark.read.schema(schemas.PRODUCT_CATALOG).parquet(paths.new_catalog)
    edges = spark.read.schema(schemas.EQUIVALENT_EDGES).parquet(paths.edges)
    synced = C.syncable_listings(sliced, as_of).select("product_id").distinct()
    new_edges = S.materialize(M.incremental_equivalents(new_catalog, edges, synced))
    T.append_to(new_edges, paths.edges)
    T.append_to(summary, paths.summary)
    return added


def backfill_equivalents(
    spark: SparkSession, catalog_path: str, edges_path: str, category_id: int | None = None
) -> None:
    """Append new scored edges; existing pairs keep their score."""
    S.configure(spark)
    catalog = spark.read.schema(schemas.PRODUCT_CATALOG).parquet(catalog_path)
    edges = spark.read.schema(schemas.EQUIVALENT_EDGES).parquet(edges_path)
    new = S.materialize(M.backfill_equivalents(catalog, edges, category_id=category_id))
    T.append_to(new, edges_path)


def repair_categories(
    spark: SparkSession, catalog_path: str, categories_path: str, new_catalog_path: str,
    report_path: str, sample_path: str, profile: str = "v2",
) -> None:
    """Write the repaired catalogue, the category distribution and the sample."""
    S.configure(spark)
    catalog = spark.read.schema(schemas.PRODUCT_CATALOG).parquet(catalog_path)
    categories = spark.read.schema(schemas.CATEGORY_NAMES).parquet(categories_path)
    filled = R.backfill_categories(catalog, profile)
    T.write_snapshot(R.apply_categories(catalog, filled), new_catalog_path)
    T.write_snapshot(R.category_distribution(catalog, categories, profile), report_path)
    T.write_snapshot(R.unmatched_sample(catalog, profile), sample_path)


def forecast_prices(spark: SparkSession, offers_path: str, forecasts_path: str, report_path: str) -> None:
    """Write every listing's expected price, and how far such forecasts are off."""
    S.configure(spark)
    offers = spark.read.schema(schemas.OFFER_LOG).parquet(offers_path)
    T.write_snapshot(forecast.forecast_prices(offers), forecasts_path)
    T.write_snapshot(forecast.withheld_error(offers), report_path)


def predict_categories(spark: SparkSession, catalog_path: str, new_catalog_path: str, report_path: str) -> None:
    """Write the catalogue with learned categories, and how good they are."""
    S.configure(spark)
    catalog = spark.read.schema(schemas.PRODUCT_CATALOG).parquet(catalog_path)
    T.write_snapshot(R.apply_categories(catalog, predict.predict_categories(catalog)), new_catalog_path)
    T.write_snapshot(predict.withheld_accuracy(catalog), report_path)


def migrate_listings_to_gold(
    spark: SparkSession, listings_path: str, catalog_path: str, facts_path: str,
    markets_path: str, new_catalog_path: str, summary_path: str, audit_path: str, latest_path: str | None = None,
) -> DataFrame:
    """Insert unseen products first, then append unnested facts and reports.

    The candidates are stored once; facts and summary are taken from them.
    """
    S.configure(spark)
    listings = spark.read.schema(schemas.LISTING_STATE).parquet(listings_path)
    catalog = spark.read.schema(schemas.PRODUCT_CATALOG).parquet(catalog_path)
    markets = spark.read.schema(schemas.MARKET_NAMES).parquet(markets_path)
    facts = spark.read.schema(schemas.PRICE_FACTS).parquet(facts_path)
    new_products = C.insert_new_products(listings, catalog)
    T.write_snapshot(catalog.unionByName(new_products), new_catalog_path)
    T.write_snapshot(R.unmapped_values(listings, catalog, markets), audit_path)
    if latest_path:
        # All candidates, so that a repeated run mends the latest prices.
        candidates = S.materialize(PR.migration_candidates(listings, catalog, markets))
        fresh = candidates.join(facts.select(*PR.FACT_KEY), PR.FACT_KEY, "left_anti")
    else:
        candidates = fresh = S.materialize(PR.fresh_candidates(listings, catalog, facts, markets))
    T.write_snapshot(R.migration_summary(listings, catalog, facts, markets, fresh), summary_path)
    return append_facts(spark, candidates, facts_path, latest_path)


def daily_price_sync(
    spark: SparkSession, listings_path: str, catalog_path: str, facts_path: str, markets_path: str, as_of=None,
    latest_path: str | None = None,
) -> DataFrame:
    S.configure(spark)
    listings = spark.read.schema(schemas.LISTING_STATE).parquet(listings_path)
    catalog = spark.read.schema(schemas.PRODUCT_CATALOG).parquet(catalog_path)
    markets = spark.read.schema(schemas.MARKET_NAMES).parquet(markets_path)
    facts = spark.read.schema(schemas.PRICE_FACTS).parquet(facts_path)
    daily = PR.daily_prices(listings, catalog, facts, markets, as_of)
    return append_facts(spark, daily, facts_path, latest_path)


def embed_products(spark: SparkSession, catalog_path: str, new_catalog_path: str, encoder_factory=None,
                   batch_size: int | None = None) -> None:
    """Write the catalogue with vectors for products that had none."""
    from gondola.operators import embed as E

    S.configure(spark)
    catalog = spark.read.schema(schemas.PRODUCT_CATALOG).parquet(catalog_path)
    factory = encoder_factory or E.HashingEncoder
    T.write_snapshot(E.with_embeddings(catalog, E.embed_products(catalog, factory, batch_size)), new_catalog_path)


def collect_product_links(spark: SparkSession, landed_path: str, links_path: str, new_links_path: str,
                          base_url: str = "", anchor_class: str = "card") -> None:
    """Upsert extracted links into the links table (last write per URL wins)."""
    from gondola.sources import pages as P

    S.configure(spark)
    landed = spark.read.schema(schemas.LANDED_PAGES).parquet(landed_path)
    fresh = P.extract_product_links(landed, anchor_class, base_url).withColumn(
        "seq", (F.col("page_seq") * 10000 + F.col("position")).cast("bigint")
    ).select("url", "name", "category", "seq")
    old = _read_or_empty(spark, links_path, schemas.LINKS)
    merged = old.unionByName(fresh).groupBy("url").agg(
        F.max_by(F.struct("name", "category", "seq"), "seq").alias("w")
    ).select("url", "w.name", "w.category", "w.seq")
    T.write_snapshot(merged, new_links_path)
