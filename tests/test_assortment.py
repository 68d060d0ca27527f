"""Unit prices, product families and learned categories. All rows are made up."""

import pytest
from pyspark.sql import functions as F
from gondola.operators import families, predict
from gondola.plans import runs
from gondola.sources.tables import read_table

SIZES = {
    "ARROZ 5KG": (5.0, "kg"), "CERVEJA 6x350ml": (2.1, "l"), "AGUA 1,5L": (1.5, "l"), "PAGUE 2 LEVE 3": (None, None),
    "OVOS 12 Unidades": (12.0, "un"), "CAFE 500 G 2 UN": (2.0, "un"), "SUCO 1.000 ML": (0.001, "l"), "X 0KG": (None, None),
    "5KGS": (None, None), "LEITE 2 X 1 LITRO": (2.0, "l"), "1,5x2kg": (2.0, "kg"), None: (None, None), "9" * 50_000: (None, None),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_families_equal_a_plain_union(spark, data_dir, folder):
    base = str(data_dir / folder)
    catalog, edges, state = (read_table(spark, base, n) for n in ("product_catalog", "equivalent_edges", "listing_state"))
    group = {r[0]: r[0] for r in catalog.select("product_id").collect()}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    links = [(r[0], r[1]) for r in edges.where("score >= 0.8").select("product_id_a", "product_id_b").collect()]
    links += [(r[0], r[1]) for r in families.shared_barcodes(catalog, state).collect()]
    for a, b in links:
        if a in group and b in group:
            low, high = sorted((root(a), root(b)))
            group[high] = low
    got = {r["product_id"]: r["family_id"] for r in families.product_families(catalog, edges, state).collect()}
    assert got == {p: root(p) for p in group}


def test_categories_are_learned(spark, data_dir, tmp_path):
    path = str(data_dir / "sf0.1" / "product_catalog.parquet")
    runs.predict_categories(spark, path, str(tmp_path / "catalog"), str(tmp_path / "report"))
    report = spark.read.parquet(str(tmp_path / "report")).first()
    assert report["withheld"] > 40 and report["as_stored"] >= 0.75 * report["withheld"]
    assert spark.read.parquet(str(tmp_path / "catalog")).where("category_id IS NULL").count() == 0


def test_without_learned_categories_all_are_general(spark):
    rows = spark.createDataFrame([("a", "ARROZ", None, None), ("b", None, None, None)], "product_id string, name string, brand string, category_id int")
    assert {tuple(r) for r in predict.predict_categories(rows).collect()} == {("a", 9), ("b", 9)}
    taught = rows.unionByName(spark.createDataFrame([("c", "Arróz  branco", "B", 4), ("d", "LEITE", None, 2)], rows.schema))
    assert {r["product_id"]: r["category_id"] for r in predict.predict_categories(taught).collect()}["a"] == 4
    assert predict.predict_categories(taught.where(F.col("product_id") == "c")).count() == 0
