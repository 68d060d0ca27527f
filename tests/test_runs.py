"""Persisting runs: reruns add nothing, unknown keys fail before writing."""

import shutil

import pytest

from gondola import schemas
from gondola.operators import prices as PR
from gondola.plans import jobs, runs


def copy_tables(data_dir, tmp_path, names):
    for n in names:
        shutil.copy(data_dir / "sf0.01" / f"{n}.parquet", tmp_path / f"{n}.parquet")
    return tmp_path


def test_collect_offers_rerun_appends_nothing(spark, data_dir, tmp_path):
    landed = str(data_dir / "sf0.01" / "landed_pages.parquet")
    offers, quarantine = str(tmp_path / "offers"), str(tmp_path / "quarantine")
    runs.collect_market_offers(spark, landed, offers, quarantine)
    first = spark.read.schema(schemas.OFFER_LOG).parquet(offers).count()
    runs.collect_market_offers(spark, landed, offers, quarantine)
    again = spark.read.schema(schemas.OFFER_LOG).parquet(offers)
    assert first > 0 and again.count() == first
    assert again.select("seq").distinct().count() == first
    assert spark.read.parquet(quarantine).where("reason IS NULL").count() == 0


def test_migration_rerun_adds_no_facts(spark, data_dir, tmp_path):
    t = copy_tables(data_dir, tmp_path, ["listing_state", "product_catalog", "market_names"])
    facts = str(tmp_path / "facts")
    spark.read.parquet(str(data_dir / "sf0.01" / "price_facts.parquet")).write.partitionBy("market_id").parquet(facts)
    before = spark.read.parquet(facts).count()
    args = (str(t / "listing_state.parquet"), str(t / "product_catalog.parquet"), facts, str(t / "market_names.parquet"))
    added = runs.migrate_listings_to_gold(spark, *args, str(tmp_path / "cat1"), str(tmp_path / "sum1"), str(tmp_path / "aud1")).count()
    assert added > 0 and spark.read.parquet(facts).count() == before + added
    again = runs.migrate_listings_to_gold(spark, *args, str(tmp_path / "cat2"), str(tmp_path / "sum2"), str(tmp_path / "aud2"))
    assert again.count() == 0


def test_sync_refuses_unknown_market(spark, data_dir, tmp_path):
    t = copy_tables(data_dir, tmp_path, ["listing_state", "product_catalog", "market_names", "price_facts", "equivalent_edges"])
    paths = runs.SyncPaths(
        listings=str(t / "listing_state.parquet"), catalog=str(t / "product_catalog.parquet"),
        facts=str(t / "price_facts.parquet"), markets=str(t / "market_names.parquet"),
        edges=str(t / "equivalent_edges.parquet"), new_catalog=str(tmp_path / "cat"), summary=str(tmp_path / "sum"),
    )
    with pytest.raises(ValueError):
        runs.sync_market_catalog(spark, paths, "nowhere")
    assert not (tmp_path / "cat").exists()


def test_latest_prices_follow_every_run(spark, data_dir, tmp_path):
    t = copy_tables(data_dir, tmp_path, ["listing_state", "product_catalog", "market_names", "equivalent_edges"])
    listings, catalog, markets, edges = (str(t / f"{n}.parquet") for n in ("listing_state", "product_catalog", "market_names", "equivalent_edges"))
    facts, latest = str(tmp_path / "facts"), str(tmp_path / "latest")
    spark.read.parquet(str(data_dir / "sf0.01" / "price_facts.parquet")).write.partitionBy("market_id").parquet(facts)
    spark.read.parquet(edges).write.parquet(str(tmp_path / "edges"))

    def check():
        kept = runs.latest_table(spark, latest, None).read()
        want = PR.latest_prices(spark.read.schema(schemas.PRICE_FACTS).parquet(facts))
        assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, want.collect()))

    paths = runs.SyncPaths(listings=listings, catalog=catalog, facts=facts, markets=markets, edges=str(tmp_path / "edges"),
                           new_catalog=str(tmp_path / "cat"), summary=str(tmp_path / "sum"), latest=latest)
    before = jobs.sync_summary(spark, str(data_dir / "sf0.01")).first()
    added = runs.sync_market_catalog(spark, paths, jobs.DEFAULT_MARKET_KEY).count()
    assert spark.read.parquet(paths.summary).first() == before and added == before["inserted"] > 0
    check()
    # The migration publishes facts of past days, which change no latest price.
    summary = str(tmp_path / "migrated")
    added = runs.migrate_listings_to_gold(spark, listings, catalog, facts, markets, str(tmp_path / "cat2"), summary, str(tmp_path / "audit"), latest).count()
    counts = spark.read.parquet(summary).first()
    assert added == counts["priced_listings"] + counts["history_facts"] > 0
    check()
    runs.daily_price_sync(spark, listings, str(tmp_path / "cat2"), facts, markets, latest_path=latest)
    check()
