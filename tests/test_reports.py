"""Repair reports reconcile with the backfill they describe."""

import pytest
from pyspark.sql import functions as F

from gondola.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_distribution_reconciles(spark, data_dir, folder):
    base = str(data_dir / folder)
    filled = jobs.backfill_categories(spark, base)
    nulls = spark.read.parquet(f"{base}/product_catalog.parquet").where("category_id IS NULL").count()
    dist = jobs.category_distribution(spark, base).collect()
    assert len(dist) == 10
    assert sum(r["assigned"] for r in dist) == filled.count() == nulls
    assert sum(r["matched"] for r in dist) == filled.where("matched").count()
    assert all(r["assigned"] == r["matched"] + r["unmatched"] and r["remaining_null"] == 0 for r in dist)
    assert filled.where("NOT matched AND category_id <> 9").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unmatched_sample_is_the_first_ten_by_name(spark, data_dir, folder):
    base = str(data_dir / folder)
    catalog = spark.read.parquet(f"{base}/product_catalog.parquet")
    unmatched = jobs.backfill_categories(spark, base).where("NOT matched").join(catalog, "product_id")
    want = [(r["product_id"], r["name"][:80]) for r in unmatched.orderBy("name", "product_id").limit(10).collect()]
    got = [(r["product_id"], r["name_80"]) for r in jobs.unmatched_sample(spark, base).collect()]
    assert sorted(got) == sorted(want)


def test_sync_summary_adds_up(spark, data_dir):
    base = str(data_dir / "sf0.01")
    row = jobs.sync_summary(spark, base).first()
    assert row["total"] == row["inserted"] + row["errors"] + row["ignored"]
    assert row["inserted"] == jobs.sync_market_catalog(spark, base).count()
    assert row["total"] == jobs.market_slice(spark, base).count()


def test_history_coverage_adds_up(spark, data_dir):
    base = str(data_dir / "odd")
    row = jobs.history_coverage(spark, base).first()
    state = spark.read.parquet(f"{base}/listing_state.parquet")
    assert row["total"] == state.count()
    assert row["pending"] == state.where(F.col("history").isNull()).count()
    assert row["pct_migrated"] == pytest.approx(100.0 * (row["total"] - row["pending"]) / row["total"])
