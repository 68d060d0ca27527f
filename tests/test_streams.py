"""Stream jobs restart from their checkpoint without loss or repeats."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from gondola import schemas
from gondola.operators import history as H
from gondola.streaming import listings as L
from gondola.streaming.buckets import BucketedTable


def _offers(spark, rows):
    """Made-up offers: (seq, source_id, day, price)."""
    full = []
    for seq, sid, day, price in rows:
        full.append((seq, "r1", sid, "M", "B", "N/A", "ARROZ", "N/A", "CAT", "SUB",
                     Decimal(price) if price is not None else None, None, "", "", 0, "bronze",
                     dt.datetime(2025, 3, day, 8, 0, 0)))
    return spark.createDataFrame(full, schemas.OFFER_LOG)


def _state_rows(df):
    return sorted(
        (r["source_id"], r["price"], r["n_points"], tuple((h["day"], h["price"]) for h in (r["history"] or [])))
        for r in df.collect()
    )


def test_merge_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    first = _offers(spark, [(1, "a", 1, "10"), (2, "a", 2, "11"), (3, "b", 2, "5")])
    second = _offers(spark, [(4, "a", 3, "11"), (5, "a", 4, "12"), (6, "c", 4, "-1")])
    third = _offers(spark, [(7, "b", 5, "6"), (8, "a", 6, "10")])
    initial = str(tmp_path / "initial")
    spark.createDataFrame([], schemas.LISTING_STATE).write.parquet(initial)
    src, root, ckpt = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    first.coalesce(1).write.mode("append").parquet(src)
    second.coalesce(1).write.mode("append").parquet(src)
    L.merge_offer_stream(spark, src, initial, root, ckpt)
    third.coalesce(1).write.mode("append").parquet(src)
    L.merge_offer_stream(spark, src, initial, root, ckpt)
    final = L.merge_offer_stream(spark, src, initial, root, ckpt)
    empty = spark.createDataFrame([], schemas.LISTING_STATE)
    want = H.merge_listings(empty, first.unionByName(second).unionByName(third))
    assert _state_rows(final) == _state_rows(want)
    assert [r["n_points"] for r in final.where("source_id = 'a'").collect()] == [4]


def test_changed_price_stream_restart_adds_no_repeats(spark, tmp_path):
    markets = spark.createDataFrame([("m", "M", 1)], schemas.MARKET_NAMES)
    facts = spark.createDataFrame([], schemas.PRICE_FACTS)

    def listing(sid, day, price):
        row = {c: None for c in schemas.LISTING_STATE.fieldNames()}
        row.update(source_id=sid, market="M", name="ARROZ", name_norm="ARROZ",
                   price=Decimal(price), collected_at=dt.datetime(2025, 3, day))
        return tuple(row[c] for c in schemas.LISTING_STATE.fieldNames())

    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    batch1 = spark.createDataFrame([listing("a", 1, "10"), listing("b", 2, "10")], schemas.LISTING_STATE)
    batch2 = spark.createDataFrame([listing("a", 3, "12"), listing("a", 2, "99")], schemas.LISTING_STATE)
    batch1.coalesce(1).write.mode("append").parquet(src)
    L.changed_price_stream(spark, src, markets, facts, out, ckpt, as_of="2025-04-01 00:00:00")
    batch2.coalesce(1).write.mode("append").parquet(src)
    L.changed_price_stream(spark, src, markets, facts, out, ckpt, as_of="2025-04-01 00:00:00")
    got = L.changed_price_stream(spark, src, markets, facts, out, ckpt, as_of="2025-04-01 00:00:00")
    rows = sorted((str(r["collected_at"].date()), str(r["price"])) for r in got.collect())
    # Day 1 opens at 10, day 2 repeats 10 (no fact), day 3 moves to 12; the
    # late day-2 row of the second file is older than the state and ignored.
    assert rows == [("2025-03-01", "10.00"), ("2025-03-03", "12.00")]
    assert got.select(F.count("*")).first()[0] == 2


def test_a_micro_batch_writes_only_the_buckets_it_touches(spark, tmp_path):
    initial, src, root, ckpt = (str(tmp_path / name) for name in ["initial", "in", "state", "ckpt"])
    many = _offers(spark, [(i, f"s{i}", 1, "10") for i in range(200)])
    H.rebuild_listings(many).write.parquet(initial)
    table = BucketedTable(spark, root, L.MERGE_STATE, H.LISTING_KEY, 16)
    _offers(spark, [(500, "s7", 2, "12"), (501, "new", 2, None)]).coalesce(1).write.parquet(src)
    final = L.merge_offer_stream(spark, src, initial, root, ckpt, buckets=16)
    before, after = table.folders(-1), table.folders(0)
    touched = final.where("source_id = 's7'").select(table.bucket()).first()[0]
    assert {b for b in after if after[b] != before.get(b)} == {touched}
    assert final.count() == 200
    assert final.where("price = 12").count() == 1


def test_a_batch_that_broke_off_is_repeated(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), L.LAST_PRICE, L.PRICE_KEY, 4)
    at = dt.datetime(2025, 3, 1)
    table.start(spark.createDataFrame([("a", 1, Decimal(1), at)], L.LAST_PRICE))
    # Data without a manifest, as a lost driver leaves it.
    spark.createDataFrame([("a", 1, Decimal(9), at)], L.LAST_PRICE).write.parquet(f"{table.root}/data/0000000000-lost/bucket=0")
    assert not table.has(0)
    rows = spark.createDataFrame([("b", 1, Decimal(2), at)], L.LAST_PRICE)
    table.commit(0, L.newest_prices(rows, table.read_beside(rows, 0)))
    assert sorted((r["product_id"], int(r["price"])) for r in table.read().collect()) == [("a", 1), ("b", 2)]


def test_price_moves_equal_a_plain_fold(spark):
    draw = random.Random(5)
    start = dt.datetime(2025, 3, 1)
    keys = [(f"p{i}", m) for i in range(6) for m in (1, 2)]
    last = {k: (Decimal(draw.randint(1, 3)), start + dt.timedelta(seconds=draw.randint(0, 300))) for k in keys[:8]}
    times = {(k, start + dt.timedelta(seconds=draw.randint(0, 600))) for k in keys for _ in range(40)}
    rows = [(*k, Decimal(draw.randint(1, 3)), t) for k, t in sorted(times)]
    want, state = [], dict(last)
    for product, market, price, time in sorted(rows, key=lambda r: r[3]):
        known = state.get((product, market))
        if known and time <= known[1]:
            continue
        if not known or known[0] != price:
            want.append((product, market, price, time))
        state[product, market] = (price, time)
    new = spark.createDataFrame(rows, L.LAST_PRICE)
    old = spark.createDataFrame([(*k, *v) for k, v in last.items()], L.LAST_PRICE)
    assert sorted(map(tuple, L.price_moves(new, old).collect())) == sorted(want)
    assert {(r[0], r[1]): (r[2], r[3]) for r in L.newest_prices(new, old).collect()} == state
