"""Listing state merges: replay, split batches, brute force and the stream."""

from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from gondola import schemas
from gondola.operators import history as H
from gondola.sources.tables import read_table
from tests.compare import norm


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_merging_twice_changes_nothing(spark, data_dir):
    base = str(data_dir / "sf0.01")
    state, offers = read_table(spark, base, "listing_state"), read_table(spark, base, "offer_log")
    once = H.merge_listings(state, offers)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = H.merge_listings(once, offers)
    assert rows(once) == rows(twice)


def test_merge_in_time_ordered_pieces_equals_merge_once(spark, data_dir):
    base = str(data_dir / "sf0.01")
    state, offers = read_table(spark, base, "listing_state"), read_table(spark, base, "offer_log")
    cut = offers.select(F.percentile_approx("collected_at", 0.5)).first()[0]
    early, late = offers.where(F.col("collected_at") <= cut), offers.where(F.col("collected_at") > cut)
    step = H.merge_listings(state, early)
    step = spark.createDataFrame(step.collect(), step.schema)
    assert rows(H.merge_listings(step, late)) == rows(H.merge_listings(state, offers))


def _brute_force_rebuild(pdf: pd.DataFrame) -> dict:
    pdf = pdf[pdf["price"].notna() & (pdf["price"] > 0)].drop_duplicates("seq")
    out = {}
    for key, g in pdf.sort_values(["collected_at", "seq"]).groupby(["source_id", "market"]):
        hist, last = [], None
        for when, price in zip(g["collected_at"], g["price"]):
            if last is None or price != last:
                hist.append((when.date(), price))
            last = price
        newest = g.iloc[-1]
        out[key] = (newest["name"], newest["price"], len(hist), g["price"].min(), g["price"].max(), hist)
    return out


def test_rebuild_equals_brute_force_on_odd_rows(spark, data_dir):
    base = str(data_dir / "odd")
    offers = read_table(spark, base, "offer_log")
    want = _brute_force_rebuild(offers.toPandas())
    got = {}
    for r in H.rebuild_listings(offers).collect():
        hist = [(h["day"], h["price"]) for h in r["history"]]
        got[(r["source_id"], r["market"])] = (r["name"], r["price"], r["n_points"], r["min_price"], r["max_price"], hist)
    assert got == want


def test_change_points_with_skew_chunks(spark):
    made_up = [(i, "900001", "Hot", i // 3, Decimal(str(1 + (i // 7) % 2))) for i in range(60)]
    df = spark.createDataFrame(made_up, "seq long, source_id string, market string, t long, price decimal(12,2)")
    df = df.withColumn("collected_at", F.timestamp_seconds(F.col("t") * 20000))
    kept = [r["seq"] for r in H.price_change_points(df).orderBy("seq").collect()]
    expected = [0] + [i for i in range(1, 60) if (i // 7) % 2 != ((i - 1) // 7) % 2]
    assert kept == expected


def test_nest_and_migrate_legacy_history(spark):
    state = spark.createDataFrame(
        [("1", "M", None, None, Decimal("5.00"), None), ("2", "M", None, None, None, None),
         ("", "M", None, None, Decimal("1.00"), None)],
        "source_id string, market string, history array<struct<day:date,price:decimal(12,2)>>, "
        "collected_at timestamp, legacy_price decimal(12,2), legacy_collected_at timestamp",
    )
    for c in schemas.LISTING_STATE.fieldNames():
        if c not in state.columns:
            state = state.withColumn(c, F.lit(None).cast(schemas.LISTING_STATE[c].dataType))
    legacy = spark.createDataFrame(
        [(1, "1", "M", "2025-03-05", Decimal("2.00")), (2, "1", "M", "2025-03-04T10:00:00", Decimal("0.00")),
         (3, "1", "M", "junk", Decimal("9.00")), (4, "1", "M", "2025-03-05 01:00:00", None),
         (5, "", "M", "2025-03-05", Decimal("1.00"))],
        "seq long, source_id string, market string, observed string, price decimal(12,2)",
    )
    attached = {r["source_id"]: r for r in H.attach_legacy_history(state, legacy).collect()}
    assert set(attached) == {"1", "2"} and attached["2"]["pending"]
    assert [str(h["day"]) for h in attached["1"]["history"]] == ["2025-03-04", "2025-03-05"]
    assert attached["1"]["n_points"] == 2 and attached["1"]["min_price"] == Decimal("0.00")
    migrated = H.migrate_legacy_history(state, legacy, F.lit("2025-04-01 00:00:00").cast("timestamp")).collect()
    assert len(migrated) == 1 and migrated[0]["price"] == Decimal("5.00")
    assert str(migrated[0]["collected_at"]) == "2025-04-01 00:00:00" and migrated[0]["legacy_price"] is None
