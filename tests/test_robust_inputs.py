"""Long, odd and tied inputs that earlier rows must survive. All rows are made up."""

import json
import unicodedata
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from gondola import schemas
from gondola.operators import comparison, history
from gondola.plans import runs
from gondola.sources import pages as P
from gondola.sources import tables as T
from tests.test_pages import landed

LONG = "x" * 120_000


def product(i, name="N", before="", price="3.5", discount="3"):
    return (f'{{"__typename":"EcommerceProduct",{before}"id":"{i}","name":"{name}","slug":"s","image":"i.jpg",'
            f'"price":{price},"priceWithDiscount":{discount}}}')


def test_embedded_records_of_any_length_and_with_other_fields(spark):
    body = "[" + ",".join([
        product(1), product(2, LONG), product(3, before='"brand":"B",'), product(4, 'a \\" } b \\u00e1'),
        product(5, discount="null"), '{"__typename":"EcommerceProduct","name":"n","id":"6","slug":"s","image":"i","price":1,"priceWithDiscount":1}',
        product("x7"), product(8),
    ]) + ',{"__typename":"EcommerceProduct","id":"9","name":"cut'
    rows = P.extract_embedded_offers(landed(spark, [(1, "embedded", body, {})])).orderBy("position").collect()
    assert [r["source_id"] for r in rows] == ["1", "2", "3", "4", "8"]
    assert rows[1]["name"] == LONG and rows[3]["name"] == 'a " } b á' and rows[0]["raw_count"] == 5


def test_links_are_all_read_unless_limited(spark):
    link = '<a {} class="card" href="/p{}"><span class="x product-name">N &amp; M</span></a>'
    body = "".join(link.format("a " * (60_000 if i == 0 else 0), i) for i in range(5))
    pages = landed(spark, [(1, "links", body, {})])
    rows = P.extract_product_links(pages, base_url="b").orderBy("position").collect()
    assert [(r["url"], r["name"]) for r in rows] == [(f"b/p{i}", "N & M") for i in range(5)]
    assert P.extract_product_links(pages, limit=2).count() == 2


def test_last_change_agrees_with_the_last_price(spark):
    day = datetime(2025, 3, 1)
    facts = [("p", 1, Decimal(5), day), ("p", 1, Decimal(7), day + timedelta(1)), ("p", 1, Decimal(5), day + timedelta(1))]
    row = comparison.price_change_report(spark.createDataFrame(facts, "product_id string, market_id int, price decimal(12,2), collected_at timestamp")).first()
    assert (row["facts"], row["changes"], row["last_price"], row["last_change_at"]) == (3, 0, 5, None)


@pytest.fixture
def tied_offers(spark):
    now = datetime(2025, 3, 1, 8)
    row = lambda seq, price: {**dict.fromkeys(schemas.OFFER_LOG.names), "seq": seq, "source_id": "1", "market": "m", "name": "n",
                              "price": Decimal(price), "collected_at": now}
    return [spark.createDataFrame([tuple(row(*r).values())], schemas.OFFER_LOG) for r in ((1, 10), (2, 11))]


def test_offers_of_one_instant_in_two_batches_both_count(spark, tied_offers):
    empty = spark.createDataFrame([], schemas.LISTING_STATE)
    first, second = tied_offers
    state = history.merge_listings(history.merge_listings(empty, first, keep_seq=True), second, keep_seq=True)
    whole = history.merge_listings(empty, first.unionByName(second))
    assert state.drop("last_seq").collect() == whole.collect()
    assert state.first()["n_points"] == 2 and state.first()["price"] == 11
    assert history.merge_listings(state, first.unionByName(second), keep_seq=True).collect() == state.collect()


def test_hot_listing_is_dealt_by_chunk_before_the_window(spark, tied_offers):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        state = spark.createDataFrame([], schemas.LISTING_STATE)
        plan = history.fold_offers(state, tied_offers[0])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("source_id" in line and "_chunk" in line for line in exchanges)


def test_appending_to_a_plain_table_keeps_its_rows(spark, tmp_path):
    path, day = str(tmp_path / "facts"), datetime(2025, 3, 1)
    fact = lambda i: (f"p{i}", i % 3, Decimal(i + 1), day, "scraping", False)
    spark.createDataFrame([fact(i) for i in range(20)], schemas.PRICE_FACTS).write.parquet(path)
    more = spark.createDataFrame([fact(i) for i in range(15, 25)], schemas.PRICE_FACTS)
    assert runs.append_facts(spark, more, path).count() == 5
    assert spark.read.schema(schemas.PRICE_FACTS).parquet(path).count() == 25
    assert runs.append_facts(spark, more, path).count() == 0
    new = str(tmp_path / "new")
    for _ in range(2):
        T.append_to(more, new, ["market_id"])
    assert spark.read.parquet(new).count() == 20 and not T.has_plain_files(spark, new)


def test_ingested_pages_are_not_read_again(spark, tmp_path):
    paths = [str(tmp_path / n) for n in ("landed", "offers", "rejected")]
    pages = landed(spark, [(1, "embedded", product(1), {"run_id": "r1"}), (2, "embedded", "nothing", {"run_id": "r1", "category_key": "b"})])
    pages.write.parquet(paths[0])
    for _ in range(2):
        runs.collect_market_offers(spark, *paths, ingested_path=str(tmp_path / "ingested"))
        assert spark.read.parquet(paths[1]).count() == 1
        assert sorted(r[0] for r in spark.read.parquet(str(tmp_path / "ingested")).collect()) == [1, 2]
