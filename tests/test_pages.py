"""Page extractors on small made-up landed pages, odd shapes included."""

import datetime as dt
import json

from gondola import schemas
from gondola.sources import pages as P

WHEN = dt.datetime(2025, 3, 3, 8, 0, 0)


def landed(spark, rows):
    """Rows of (page_seq, format, body, extra dict) as landed pages (made up for the test)."""
    out = []
    for seq, fmt, body, extra in rows:
        base = dict(run_id="r1", market="M", branch="B", category="CAT", category_key="cat-1",
                    subcategory="7", request_key="", page_no=1, http_status=200)
        base.update(extra)
        out.append((seq, base["run_id"], base["market"], base["branch"], fmt, base["category"],
                    base["category_key"], base["subcategory"], base["request_key"], base["page_no"],
                    base["http_status"], WHEN, body))
    return spark.createDataFrame(out, schemas.LANDED_PAGES.simpleString().replace("struct<", "").rstrip(">"))


def as_dicts(df, key=("page_seq", "position")):
    return sorted((r.asDict() for r in df.collect()), key=lambda r: tuple(r[k] for k in key))


HTML = """<html><body>
<script>var x = '<form class="product-form" data-json=\\'{"item_id": 999}\\'>';</script>
<!-- <img src="commented.jpg"> -->
<div><img data-src='https://img/1.jpg' src="blank.gif"></div>
<form data-json='{"item_id": 1, "item_name": "Caf&eacute; &amp; Leite", "price": "10.50", "item_brand": "B1", "item_category1": "Bebidas", "item_category2": "Sub"}' class="buy product-form"><input value="p-1" name="slug"></form>
<form class="other" data-json='{"item_id": 5}'></form>
<form class="product-form" data-json="{&quot;item_name&quot;: &quot;Sem id&quot;, &quot;price&quot;: 3}"><input name="slug" value="p-2"></form>
<img src="https://img/3.jpg">
<form class="product-form" data-json='not json'><input name='slug' value='p-3'></form>
</body></html>"""


def test_html_page_without_image(spark):
    body = '<form class="product-form" data-json=\'{"item_id": 7, "price": 1}\'></form>'
    pages = landed(spark, [(2, "html", body, {})])
    assert P.preceding_images(pages).first()["image_url"] == "N/A"


EMBEDDED = (
    '0:["$","html",null]\n7:[{"__typename":"EcommerceProduct","id":"18","name":"Salgadinho","slug":"s-18",'
    '"image":"18.jpg","price":8.95,"priceWithDiscount":null},'
    '{"__typename":"EcommerceProduct","id":"113","name":"Queijo Mu\\u00e7arela Pão","slug":"q-113",'
    '"image":"113.jpg","price":31.8,"priceWithDiscount":28.62},'
    '{"__typename":"EcommerceProduct","id":"5","name":"Zero","slug":"z-5","image":"5.jpg","price":0,"priceWithDiscount":0}]'
)


def test_tree_tabs_subcategories_links(spark):
    tree = json.dumps([
        {"name": "Doces", "url": "https://h/doces/", "children": [
            {"name": "Goiabada", "url": "https://h/doces/goiabada", "children": [{"name": "deep", "url": "x"}]},
            {"name": "Goiabada 2", "url": "https://h/doces/goiabada"}]},
        {"name": "Peixaria", "url": "https://h/peixaria/", "children": []},
    ])
    tabs = json.dumps({"return": [{"id": 1, "name": "Frios"}, {"id": 2, "name": "Uso e Consumo"},
                                  {"id": 1, "name": "Frios"}, {"id": 3, "name": "outras despesas"}]})
    s102 = json.dumps({"return": {"subcategory": []}})
    s101 = json.dumps({"return": {"subcategory": [{"id_subcategoria": "4"}, {"id_subcategoria": "4"}]}})
    links = ('<a class="card x" href="/p/1"><span class="product-name"> A &amp; B </span></a>'
             '<a class="other" href="/p/2"></a><a href="https://full/3" class="card"></a>')
    pages = landed(spark, [
        (20, "tree", tree, {}), (21, "tabs", tabs, {}),
        (22, "subcategories", s102, {"request_key": "1.02", "category_key": "58"}),
        (23, "subcategories", s101, {"request_key": "1.01", "category_key": "58"}),
        (24, "subcategories", s102, {"request_key": "1.00", "category_key": "59"}),
        (25, "links", links, {}),
    ])
    tree_rows = sorted(tuple(r) for r in P.flatten_category_tree(pages).collect())
    assert tree_rows == [("r1", "DOCES", "doces", "goiabada", "Goiabada"),
                         ("r1", "PEIXARIA", "peixaria", "peixaria", "Peixaria")]
    assert sorted((r["category_id"], r["name"]) for r in P.shelf_categories(pages).collect()) == [(1, "Frios")]
    subs = P.expand_subcategories(pages)
    assert sorted(r["subcategory_id"] for r in subs.where("category_key = '58'").collect()) == [4]
    assert subs.where("category_key = '59'").count() == 50
    got = as_dicts(P.extract_product_links(pages, "card", "https://base"))
    assert [(g["url"], g["name"]) for g in got] == [("https://base/p/1", "A & B"), ("https://full/3", None)]


def test_decode_entities(spark):
    df = spark.createDataFrame(
        [("Caf&eacute; &amp; P&#227;o &#x27;x&#39; &amp;quot; &bogus; & &#0; a&b",), (None,), ("plain",)], "t string"
    )
    got = [r[0] for r in df.select(P.decode_entities(df["t"])).collect()]
    assert got == ["Café & Pão 'x' &quot; &bogus; & &#0; a&b", None, "plain"]
