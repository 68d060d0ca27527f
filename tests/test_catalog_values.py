"""Values written to the catalogue, over small made-up listings."""

import datetime as dt
import hashlib
from decimal import Decimal

from gondola import schemas
from gondola.operators import catalog as C
from gondola.operators import reports as R

BARCODE = "7891234567895"


def _table(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schema)


def _listing(source_id, name, market="M", day=1, **fields):
    return {"source_id": source_id, "market": market, "name": name, "name_norm": name, "price": Decimal(5),
            "collected_at": dt.datetime(2025, 3, day), **fields}


def _md5(name):
    return hashlib.md5(name.encode()).hexdigest()


def _markets(spark):
    return spark.createDataFrame([("m", "M", 1), ("n", "N", 2)], schemas.MARKET_NAMES)


def test_upsert_replaces_with_values_and_never_with_nulls(spark):
    catalog = _table(spark, schemas.PRODUCT_CATALOG, [
        {"product_id": "old", "name": "ARROZ", "brand": "TIO", "barcode": BARCODE, "image_url": "a.jpg", "product_type": "grain", "active": False},
        {"product_id": "rest", "name": "SAL", "brand": "CISNE", "active": False},
    ])
    listings = _table(spark, schemas.LISTING_STATE, [
        _listing("1", "ARROZ", brand="VELHA", image_url="b.jpg", day=1),
        _listing("2", "ARROZ", brand="NOVA", day=2),
        _listing("3", "XYZ", brand="MARCA", ean=BARCODE),
    ])
    dedup = C.dedupe_product_names(listings, _markets(spark))
    got = {r["name"]: r for r in C.upsert_products(dedup, catalog).collect()}
    fields = ["product_id", "brand", "barcode", "image_url", "product_type", "active"]
    assert {name: tuple(r[f] for f in fields) for name, r in got.items()} == {
        "ARROZ": ("old", "NOVA", BARCODE, "a.jpg", "grain", True),
        "SAL": ("rest", "CISNE", None, None, None, False),
        "XYZ": (_md5("XYZ"), "MARCA", BARCODE, None, None, True),
    }


def test_new_products_take_the_first_listing_and_share_no_barcode(spark):
    catalog = _table(spark, schemas.PRODUCT_CATALOG, [{"product_id": "old", "name": "ARROZ", "active": True}])
    listings = _table(spark, schemas.LISTING_STATE, [
        _listing("1", "ARROZ", brand="TIO"),
        _listing("1", "XYZ B", market="N", brand="LATER"),
        _listing("9", "XYZ B", brand="FIRST", ean=BARCODE),
        _listing("2", "XYZ A", brand="OTHER", ean=BARCODE, image_url="a.jpg"),
        _listing("3", ""),
    ])
    got = C.insert_new_products(listings, catalog).select("product_id", "name", "brand", "barcode", "image_url").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == [
        (_md5("XYZ A"), "XYZ A", "OTHER", BARCODE, "a.jpg"),
        (_md5("XYZ B"), "XYZ B", "FIRST", None, None),
    ]


def test_unmapped_values_name_each_unknown_label_and_market_once(spark):
    catalog = _table(spark, schemas.PRODUCT_CATALOG, [{"product_id": "old", "name": "QQQ", "active": True}])
    listings = _table(spark, schemas.LISTING_STATE, [
        _listing("1", "XYZ A", category="ZZZ"),
        _listing("2", "XYZ B", category="ZZZ"),
        _listing("3", "XYZ C", category=""),
        _listing("4", "QQQ", category="YYY"),
        _listing("5", "QQQ", market="NOWHERE"),
        _listing("6", "QQQ", market="NOWHERE"),
    ])
    got = R.unmapped_values(listings, catalog, _markets(spark)).select("kind", "value", "market").collect()
    assert sorted(map(tuple, got)) == [("label", "ZZZ", "M"), ("market", "NOWHERE", None)]
