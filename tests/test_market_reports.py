"""Reports on runs, baskets, price leaders, new names and forecasts, against plain Python."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F
from gondola.operators import forecast
from gondola.plans import jobs
from gondola.sources.tables import read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
def test_price_leaders(spark, data_dir, folder):
    base = str(data_dir / folder)
    family = {r["product_id"]: r["family_id"] for r in jobs.product_families(spark, base).collect()}
    ids = {r["market_id"] for r in read_table(spark, base, "market_names").collect()}
    series = defaultdict(dict)
    for r in read_table(spark, base, "price_facts").collect():
        if r["price"] > 0 and r["market_id"] in ids and r["product_id"] in family:
            at = series[r["product_id"], r["market_id"]]
            at[r["collected_at"]] = min(r["price"], at.get(r["collected_at"], r["price"]))
    moves = defaultdict(set)
    for (product, market), at in series.items():
        times = sorted(at)
        for a, b in zip(times, times[1:]):
            if at[a] != at[b]:
                moves[family[product], at[b] > at[a]].add((b.date(), market))
    led, followed, movers = Counter(), defaultdict(list), set()
    for (fam, _), found in moves.items():
        movers |= {(fam, m) for _, m in found}
        for day in {d for d, _ in found}:
            if any(timedelta(0) < day - d <= timedelta(30) for d, _ in found):
                continue
            first = {m for d, m in found if d == day}
            led.update((fam, m) for m in first)
            for m in {m for _, m in found} - first:
                later = [(d - day).days for d, other in found if other == m and d > day]
                if later and min(later) <= 30:
                    followed[fam, m].append(min(later))
    mean = {k: round(sum(days) / len(days), 9) for k, days in followed.items()}
    want = {k: (led[k], len(followed.get(k, ())), mean.get(k)) for k in movers}
    got = {(r[0], r[1]): (r[2], r[3], r[4] and round(r[4], 9)) for r in jobs.price_leaders(spark, base).collect()}
    assert got == want


def test_names_lead_to_the_latest_one(spark):
    """Made-up listing that is called A, then B, then C."""
    state = spark.createDataFrame([("1", "m", None, "a", None)], "source_id string, market string, name_norm string, name string, collected_at timestamp")
    offers = spark.sql("""SELECT * FROM VALUES (1L, '1', 'm', 'B', 1.0, TIMESTAMP'2024-01-01'), (2L, '1', 'm', 'Ç', 1.0, TIMESTAMP'2024-01-02'),
                          (3L, '1', 'm', ' c ', 1.0, TIMESTAMP'2024-01-03') AS t(seq, source_id, market, name, price, collected_at)""")
    catalog = spark.createDataFrame([(n, n) for n in "ABCD"], "product_id string, name string")
    got = jobs.renames.renamed_products(catalog, state, offers).collect()
    assert {(r["product_id"], r["new_name"], r["listings"]) for r in got} == {("A", "C", 1), ("B", "C", 1)}


def test_forecasts_beat_the_last_price(spark, data_dir):
    offers = read_table(spark, str(data_dir / "sf0.01"), "offer_log")
    report = forecast.withheld_error(offers).first()
    assert report["listings"] >= 200 and report["forecast_error"] <= report["repeated_error"]


@FOLDERS
def test_every_listing_has_one_forecast(spark, data_dir, folder):
    offers = read_table(spark, str(data_dir / folder), "offer_log")
    got = {(r[0], r[1]): r[2] for r in forecast.forecast_prices(offers).collect()}
    again = {(r[0], r[1]): r[2] for r in forecast.forecast_prices(offers.repartition(5, F.rand(1))).collect()}
    assert got == again and min(got.values()) > 0
    assert got.keys() == {(r["source_id"], r["market"]) for r in offers.where("price > 0").collect()}
