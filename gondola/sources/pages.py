"""Landed catalogue pages: one extractor per payload format.

Every extractor is a narrow, per-row plan over ``landed_pages``: the body is
parsed once (``try_parse_json`` into a VARIANT, or regular expressions for
text and HTML pages), the items of a page are exploded with their 0-based
position, and fields are read with ``try_variant_get`` so a wrong shape gives
null instead of failing the task. Nothing here shuffles except
:func:`listing_details` (a join of grid ids to detail pages) and
:func:`flatten_category_tree` (first row per slug pair).

HTML is read by pattern extraction for the known page shapes, not by a DOM:
comments and script blocks are removed first, attributes may come in any
order with either quote style, and entities are decoded with ``&amp;`` last.
"""

from __future__ import annotations

import json
from functools import lru_cache
from html import entities as html_entities

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola import schemas
from gondola.functions import text

# A quoted or bare attribute run inside a tag: '>' may appear inside quotes.
# Possessive, so that a tag of any length is read without recursion.
_ATTRS = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
# A JSON string of any length, escapes included.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


# Where the answers of each format hold their items and declared totals.
GRAPHQL_ITEMS, GRAPHQL_COUNT = "$.data.search.products.edges", "$.data.search.products.pageInfo.totalCount"
FEED_ITEMS = "$.return.products"
GRID_ITEMS, GRID_COUNT = "$.productSearch.productIds", "$.productSearch.count"


def pages_of(landed: DataFrame, fmt: str, ok_only: bool = True) -> DataFrame:
    """Pages of one format (successful ones only by default)."""
    cond = F.col("format") == fmt
    if ok_only:
        cond = cond & (F.col("http_status") == 200)
    return landed.where(cond)


def _money(v: Column, path: str) -> Column:
    """A number, or numeric text, at ``path`` rounded to cents; else null."""
    return F.try_variant_get(v, path, "decimal(12,2)")


def _str(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _items(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<variant>")


# --------------------------------------------------------------------- GraphQL


def named(fields: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in fields.items()]


def graphql_fields(e: Column) -> dict[str, Column]:
    """The fields of one edge of a search answer."""
    name = text.repair_mojibake(_str(e, "$.node.name"))
    brand = text.repair_mojibake(_str(e, "$.node.brand.name"))
    gtin = _str(e, "$.node.gtin")
    image = F.coalesce(_str(e, "$.node.image[0].url"), _str(e, "$.node.image.url"))
    return {
        "source_id": _str(e, "$.node.id"),
        "name": F.coalesce(F.upper(text.strip_edges(name)), F.lit("N/A")),
        "brand": F.coalesce(brand, F.lit("N/A")),
        "ean": F.when(F.length(gtin) >= 12, gtin).otherwise(F.lit("N/A")),
        "image_url": F.coalesce(image, F.lit("N/A")),
        "low_price": _money(e, "$.node.offers.lowPrice"),
        "first_price": _money(e, "$.node.offers.offers[0].price"),
        "_unparsable": F.try_variant_get(e, "$.node", "variant").isNull(),
    }


def extract_graphql_offers(landed: DataFrame) -> DataFrame:
    """One raw offer per ``data.search.products.edges`` node."""
    edges = _items(F.try_parse_json("body"), GRAPHQL_ITEMS)
    rows = pages_of(landed, "graphql").select("page_seq", "category", F.posexplode(edges).alias("position", "e"))
    return rows.select(
        "page_seq", F.col("position").cast("int").alias("position"),
        *named(graphql_fields(F.col("e"))), "category",
    )


# -------------------------------------------------------------------- Embedded

# A product object from its type on, up to the first brace outside a string.
EMBEDDED_OBJECT = r'(?s)"__typename"\s*:\s*"EcommerceProduct"(?:[^"}]++|' + _JSON_STRING + ")*+"
# The fields a record must have, in this order.
EMBEDDED_FIELDS = ["id", "name", "slug", "image", "price", "priceWithDiscount"]
_EMBEDDED_FIELD = (
    r'(?s)"(' + "|".join(EMBEDDED_FIELDS) + r')"\s*:\s*(' + _JSON_STRING + r'|[^\s",{}\[\]]++)'
)


def embedded_records(body: Column) -> Column:
    """The values of :data:`EMBEDDED_FIELDS` of each product object in a text.

    An object counts when it has all of them, in order: a quoted number as id,
    three texts, and two numbers. A null discount is no number.
    """
    texts, number = r'^"', r"^-?[0-9.]+(?:[eE][-+]?[0-9]+)?$"
    shapes = [r'^"[0-9]+"$', texts, texts, texts, number, number]

    def read(record: Column) -> Column:
        names = F.regexp_extract_all(record, F.lit(_EMBEDDED_FIELD), 1)
        values = F.regexp_extract_all(record, F.lit(_EMBEDDED_FIELD), 2)
        return F.transform(
            F.array(*(F.array_position(names, name).cast("int") for name in EMBEDDED_FIELDS)),
            lambda at: F.struct(at.alias("at"), F.when(at > 0, F.get(values, at - 1)).alias("value")),
        )

    def complete(fields: Column) -> Column:
        ok = F.lit(True)
        for i, shape in enumerate(shapes):
            ok = ok & F.coalesce(fields[i]["value"].rlike(shape), F.lit(False))
            if i:
                ok = ok & (fields[i]["at"] > fields[i - 1]["at"])
        return ok

    objects = F.regexp_extract_all(body, F.lit(EMBEDDED_OBJECT), 0)
    return F.transform(F.filter(F.transform(objects, read), complete), lambda r: r["value"])


def _json_text(quoted: Column) -> Column:
    """A quoted JSON string with its escapes (``\\u00e1``) decoded."""
    plain = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    return F.coalesce(F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<string>")[0], plain)


def embedded_fields(record: Column) -> dict[str, Column]:
    """The fields of one record of :func:`embedded_records`."""
    value = dict(zip(EMBEDDED_FIELDS, (record[i] for i in range(len(EMBEDDED_FIELDS)))))
    return {
        "source_id": F.translate(value["id"], '"', ""),
        "name": _json_text(value["name"]),
        "slug": _json_text(value["slug"]),
        "image": _json_text(value["image"]),
        "price": value["price"].try_cast("double").cast(schemas.MONEY),
        "discount": value["priceWithDiscount"].try_cast("double").cast(schemas.MONEY),
    }


def extract_embedded_offers(landed: DataFrame) -> DataFrame:
    """Every ``EcommerceProduct`` record found in a text page, in body order."""
    pages = pages_of(landed, "embedded").select("page_seq", embedded_records(F.col("body")).alias("recs"))
    rows = pages.select(
        "page_seq",
        F.size("recs").cast("int").alias("raw_count"),
        F.posexplode("recs").alias("position", "rec"),
    )
    return rows.select(
        "page_seq", F.col("position").cast("int").alias("position"), *named(embedded_fields(F.col("rec"))), "raw_count")


# ------------------------------------------------------------------------ HTML

# Tokens of a text with character references: decimal and hex numeric
# references, named references, and the text between them.
_ENTITY_TOKENS = r"&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&[A-Za-z][A-Za-z0-9]*;|[^&]+|&"


@lru_cache(maxsize=1)
def _named_entities() -> Column:
    """The HTML5 named character references that end with ';', as a map.

    Built once: an expression is independent of the session, so every plan
    shares this one literal instead of shipping the table again.
    """
    table = {"&" + k: v for k, v in html_entities.html5.items() if k.endswith(";")}
    return F.from_json(F.lit(json.dumps(table)), "map<string,string>")


def decode_entities(col: Column) -> Column:
    """Decode HTML character references in one pass (``&amp;quot;`` gives
    ``&quot;``): numeric ones through UTF-32, named ones through a map of the
    HTML5 names; anything unknown is kept as written.
    """
    named = _named_entities()

    def one(t: Column) -> Column:
        dec = F.when(t.rlike(r"^&#[0-9]+;$"), F.regexp_extract(t, r"[0-9]+", 0).cast("bigint"))
        hexa = F.when(
            t.rlike(r"^&#[xX][0-9a-fA-F]+;$"),
            F.conv(F.regexp_extract(t, r"[0-9a-fA-F]+;", 0).substr(F.lit(1), F.length(t) - 4), 16, 10).cast("bigint"),
        )
        cp = F.coalesce(dec, hexa)
        valid = (cp > 0) & (cp <= 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
        char = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
        return F.coalesce(F.when(valid, char), F.try_element_at(named, t), t)

    decoded = F.array_join(F.transform(F.regexp_extract_all(col, F.lit(_ENTITY_TOKENS), 0), one), "")
    return F.when(F.instr(col, "&") > 0, decoded).otherwise(col)


def strip_comments_and_scripts(body: Column) -> Column:
    """Remove HTML comments and script blocks, whose text holds no tags."""
    body = F.regexp_replace(body, r"(?s)<!--.*?-->", "")
    return F.regexp_replace(body, r"(?is)<script\b" + _ATTRS + r">.*?</script\s*>", "")


def attribute(tag: Column, name: str, decode: bool = True) -> Column:
    """Value of attribute ``name`` in a tag (either quote style or bare).

    Character references are decoded unless the value is only compared.
    """
    pattern = r"""(?is)[\s"']""" + name + r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
    found = F.regexp_extract(tag, pattern, 0) != ""
    value = F.concat(*(F.regexp_extract(tag, pattern, i) for i in (1, 2, 3)))
    return F.when(found, decode_entities(value) if decode else value)


def _has_class(tag: Column, cls: str) -> Column:
    classes = F.split(F.trim(F.coalesce(attribute(tag, "class", decode=False), F.lit(""))), r"\s+")
    return F.array_contains(classes, cls)


_TAG = r"</?[a-zA-Z]" + _ATTRS + ">"
_IMG_TAG = r"(?i)<img\b" + _ATTRS + ">"
_FORM_OPEN = r"(?i)^<form\b" + _ATTRS + ">"
_INPUT_TAG = r"(?i)<input\b" + _ATTRS + ">"


def _slug_tag(form: Column) -> Column:
    """The first input named 'slug' inside a form, whatever the attribute order."""
    inputs = F.regexp_extract_all(form, F.lit(_INPUT_TAG), 0)
    return F.get(F.filter(inputs, lambda t: attribute(t, "name", decode=False) == "slug"), F.lit(0))


def page_segments(body: Column) -> Column:
    """A page without comments and scripts, cut before every ``<form``."""
    return F.split(strip_comments_and_scripts(body), r"(?i)(?=<form\b)")


def last_images(segments: str) -> Column:
    """The last image tag of each segment, null where it has none."""
    return F.transform(segments, lambda s: F.try_element_at(F.regexp_extract_all(s, F.lit(_IMG_TAG), 0), F.lit(-1)))


def product_forms(segments: str, images: str) -> Column:
    """Opening tag, slug input and nearest earlier image of each product form.

    Segment k holds form k and everything up to the next form, so the image is
    the last one of the nearest earlier segment that has any.
    """
    return F.filter(
        F.transform(
            segments,
            lambda s, i: F.struct(
                F.regexp_extract(s, _FORM_OPEN, 0).alias("tag"),
                _slug_tag(F.regexp_extract(s, r"(?is)^.*?(?:</form\s*>|\z)", 0)).alias("slug_tag"),
                F.try_element_at(F.filter(F.slice(images, 1, i), lambda x: x.isNotNull()), F.lit(-1)).alias("img"),
            ),
        ),
        lambda f: (f["tag"] != "") & _has_class(f["tag"], "product-form"),
    )


def image_address(img: Column) -> Column:
    return F.when(img.isNull(), F.lit("N/A")).otherwise(
        F.coalesce(attribute(img, "data-src"), attribute(img, "src"), F.lit("N/A")))


def html_forms(landed: DataFrame, ok_only: bool = True) -> DataFrame:
    """Product forms of HTML pages with their data, slug and image.

    All of it is array work inside one row, so no shuffle is needed.
    """
    pages = pages_of(landed, "html", ok_only).select("page_seq", "category", page_segments(F.col("body")).alias("segs"))
    pages = pages.select("*", last_images("segs").alias("imgs"))
    rows = pages.select("page_seq", "category", F.posexplode(product_forms("segs", "imgs")).alias("position", "f"))
    return rows.select(
        "page_seq", F.col("position").cast("int").alias("position"), "category",
        attribute(F.col("f.tag"), "data-json").alias("data_json"),
        attribute(F.col("f.slug_tag"), "value").alias("slug"),
        image_address(F.col("f.img")).alias("image_url"),
    )


def preceding_images(landed: DataFrame) -> DataFrame:
    """For each product form, the nearest image tag before it on the page."""
    return html_forms(landed, ok_only=False).select("page_seq", "position", "image_url")


def html_fields(v: Column, slug: Column, image_url: Column, category: Column) -> dict[str, Column]:
    """The fields of one product form, from its parsed data."""
    fields = {
        "name": F.coalesce(_str(v, "$.item_name"), F.lit("SEM NOME")),
        "brand": _str(v, "$.item_brand"),
        "price": _money(v, "$.price"),
        "category": F.coalesce(F.upper(_str(v, "$.item_category1")), category),
        "subcategory": _str(v, "$.item_category2"),
        "image_url": image_url,
    }
    return {
        "source_id": F.coalesce(_str(v, "$.item_id"), slug),
        **{name: F.when(v.isNotNull(), column) for name, column in fields.items()},
        "_unparsable": v.isNull(),
    }


def extract_html_offers(landed: DataFrame) -> DataFrame:
    """One raw offer per product form, fields read from its ``data-json``."""
    forms = html_forms(landed).withColumn("v", F.try_parse_json("data_json"))
    fields = html_fields(F.col("v"), F.col("slug"), F.col("image_url"), F.col("category"))
    return forms.select("page_seq", "position", *named(fields))


# ------------------------------------------------------------------------ Feed


def feed_fields(p: Column) -> dict[str, Column]:
    """The fields of one product of a feed."""
    return {
        "sku": _str(p, "$.sku"),
        "catid": F.try_variant_get(p, "$.catid", "int"),
        "barcode": _str(p, "$.barcode"),
        "name": _str(p, "$.name"),
        "price": _money(p, "$.price"),
        "club_price": _money(p, "$.offer.offer_connect"),
        "imghash": _str(p, "$.imghash"),
        "is_kg": F.coalesce(F.try_variant_get(p, "$.is_kg", "int"), F.lit(0)),
        "_unparsable": F.try_variant_get(p, "$", "map<string,variant>").isNull(),
    }


def extract_feed_offers(landed: DataFrame) -> DataFrame:
    """One raw offer per ``return.products`` element of REST feed pages."""
    pages = pages_of(landed, "feed").select("page_seq", "subcategory", _items(F.try_parse_json("body"), FEED_ITEMS).alias("ps"))
    rows = pages.select("page_seq", "subcategory", F.size("ps").cast("int").alias("raw_count"), F.posexplode("ps").alias("position", "p"))
    return rows.select(
        "page_seq", F.col("position").cast("int").alias("position"), *named(feed_fields(F.col("p"))),
        F.col("subcategory").alias("requested_subcategory"), "raw_count",
    )


# ----------------------------------------------------------- Grid and detail


def extract_listing_ids(landed: DataFrame) -> DataFrame:
    """Listed product ids and the declared total of search grid pages."""
    pages = pages_of(landed, "grid").select(
        "page_seq", "run_id", "market", "category", F.try_parse_json("body").alias("v"),
    )
    rows = pages.select(
        "page_seq", "run_id", "market", "category",
        F.try_variant_get("v", GRID_COUNT, "int").alias("declared_count"),
        F.posexplode(_items(F.col("v"), GRID_ITEMS)).alias("position", "e"),
    )
    return rows.select(
        "page_seq",
        F.col("position").cast("int").alias("position"),
        "run_id",
        _str(F.col("e"), "$.productID").alias("source_id"),
        "declared_count",
        "category",
        "market",
    )


def detail_fields(v: Column) -> dict[str, Column]:
    """The fields of a product's detail page."""
    return {
        "name": _str(v, "$.product.productName"),
        "brand": _str(v, "$.product.brand"),
        "price": _money(v, "$.product.price.sales.value"),
        "image_url": F.coalesce(_str(v, "$.product.images.large[0].absURL"), F.lit("")),
    }


def extract_detail_offers(landed: DataFrame) -> DataFrame:
    """One raw offer per product detail page with valid JSON."""
    pages = pages_of(landed, "detail").select(
        "page_seq", "run_id", "market", "request_key", "fetched_at", F.try_parse_json("body").alias("v")
    ).where(F.col("v").isNotNull())
    return pages.select(
        "page_seq", "run_id", F.col("request_key").alias("source_id"), *named(detail_fields(F.col("v"))), "market", "fetched_at")


def listing_details(landed: DataFrame) -> DataFrame:
    """Grid ids joined to their detail page of the same run and market.

    When a run holds several detail pages for one id, the latest page wins;
    each grid listing of an id gives its own row. Both sides are keyed by
    (run, market, id), so the join is an ordinary shuffled equi-join whose
    sides are each reduced first.
    """
    ids = extract_listing_ids(landed)
    details = extract_detail_offers(landed)
    latest = details.groupBy("run_id", "market", "source_id").agg(
        F.max_by(
            F.struct("page_seq", "name", "brand", "price", "image_url", "fetched_at"), "page_seq"
        ).alias("d")
    )
    joined = ids.join(latest, ["run_id", "market", "source_id"], "inner")
    return joined.select(
        F.col("page_seq").alias("grid_page_seq"),
        "position",
        F.col("d.page_seq").alias("detail_page_seq"),
        "source_id",
        F.col("d.name").alias("name"),
        F.col("d.brand").alias("brand"),
        F.col("d.price").alias("price"),
        F.col("d.image_url").alias("image_url"),
        F.upper("category").alias("category"),
    )


# ------------------------------------------------- Category discovery pages


def flatten_category_tree(landed: DataFrame) -> DataFrame:
    """(category, slug, subcategory slug, subcategory) rows of category trees.

    A parent without children pairs with itself; grandchildren are ignored.
    When rows share a slug pair within a run, the first in body order wins.
    """
    pages = pages_of(landed, "tree").select(
        "page_seq", "run_id", _items(F.try_parse_json("body"), "$").alias("parents")
    )
    parents = pages.select("page_seq", "run_id", F.posexplode("parents").alias("pi", "p"))
    kids = parents.select(
        "page_seq", "run_id", "pi", "p",
        F.posexplode_outer(_items(F.col("p"), "$.children")).alias("ci", "c"),
    )
    parent_url = _str(F.col("p"), "$.url")
    child = F.when(F.col("c").isNull(), F.col("p")).otherwise(F.col("c"))
    rows = kids.select(
        "run_id",
        F.struct(
            "page_seq", "pi", F.coalesce("ci", F.lit(-1)).alias("ci"),
        ).alias("order"),
        F.upper(_str(F.col("p"), "$.name")).alias("category"),
        text.last_segment(parent_url).alias("category_slug"),
        text.last_segment(_str(child, "$.url")).alias("subcategory_slug"),
        _str(child, "$.name").alias("subcategory"),
    )
    first = rows.groupBy("run_id", "category_slug", "subcategory_slug").agg(
        F.min_by(F.struct("category", "subcategory"), "order").alias("w")
    )
    return first.select("run_id", "w.category", "category_slug", "subcategory_slug", "w.subcategory")


# Subcategory ids requested when a category declares none.
DEFAULT_SUBCATEGORY_IDS = list(range(50))


def expand_subcategories(landed: DataFrame) -> DataFrame:
    """Subcategory ids to request per (run, market, category).

    The declared ids of the highest API version whose list is non-empty;
    when every version is empty, the default range.
    """
    pages = landed.where(F.col("format") == "subcategories").select(
        "run_id", "market", "category_key",
        F.col("request_key").try_cast("double").alias("version"),
        F.col("request_key").alias("version_text"),
        F.array_distinct(
            F.transform(
                _items(F.try_parse_json("body"), "$.return.subcategory"),
                lambda e: F.try_variant_get(e, "$.id_subcategoria", "int"),
            )
        ).alias("ids"),
    ).withColumn("ids", F.filter("ids", lambda x: x.isNotNull()))
    best = pages.groupBy("run_id", "market", "category_key").agg(
        F.max_by(
            "ids",
            F.when(F.size("ids") > 0, F.struct("version", "version_text")),
        ).alias("ids")
    )
    default = F.array(*[F.lit(i) for i in DEFAULT_SUBCATEGORY_IDS])
    return best.select(
        "run_id", "market", "category_key",
        F.explode(F.array_distinct(F.coalesce("ids", default))).alias("subcategory_id"),
    )


# Tab names that are internal-use shelves, matched as upper-case substrings.
INTERNAL_TABS = ["INSUMOS", "CONSUMO", "OUTRAS DESPESAS"]


def shelf_categories(landed: DataFrame) -> DataFrame:
    """Shelf tabs of the feed markets, without internal-use tabs."""
    pages = landed.where(F.col("format") == "tabs").select(
        "page_seq", "market", _items(F.try_parse_json("body"), "$.return").alias("tabs")
    )
    rows = pages.select("page_seq", "market", F.posexplode("tabs").alias("pos", "t")).select(
        "page_seq", "market", "pos",
        F.try_variant_get("t", "$.id", "int").alias("category_id"),
        _str(F.col("t"), "$.name").alias("name"),
    )
    internal = None
    for word in INTERNAL_TABS:
        hit = F.instr(F.upper(F.coalesce("name", F.lit(""))), word) > 0
        internal = hit if internal is None else internal | hit
    kept = rows.where(~internal)
    first = kept.groupBy("page_seq", "category_id").agg(
        F.min_by(F.struct("market", "name"), "pos").alias("w")
    )
    return first.select("page_seq", "w.market", F.col("category_id").cast("int"), "w.name")


# ------------------------------------------------------------- Product links


def extract_product_links(
    landed: DataFrame, anchor_class: str = "card", base_url: str = "", limit: int | None = None
) -> DataFrame:
    """Anchors of a class on link pages: URL, product name and category.

    ``limit`` reads only the first matching anchors of each page; by default
    all are read.
    """
    anchor = r"(?is)<a\b" + _ATTRS + r">.*?</a\s*>"
    opening = r"(?is)^<a\b" + _ATTRS + ">"
    span = r"(?is)<span\b" + _ATTRS + r">.*?</span\s*>"
    anchors = F.filter(
        F.regexp_extract_all(strip_comments_and_scripts(F.col("body")), F.lit(anchor), 0),
        lambda a: _has_class(F.regexp_extract(a, opening, 0), anchor_class),
    )
    if limit is not None:
        anchors = F.slice(anchors, 1, limit)
    rows = pages_of(landed, "links").select("page_seq", "category", F.posexplode(anchors).alias("position", "a"))
    href = attribute(F.regexp_extract("a", opening, 0), "href")
    named = F.get(F.filter(
        F.regexp_extract_all("a", F.lit(span), 0),
        lambda s: _has_class(F.regexp_extract(s, r"(?is)^<span\b" + _ATTRS + ">", 0), "product-name"),
    ), F.lit(0))
    name = F.regexp_extract(named, r"(?is)^<span\b" + _ATTRS + r">(.*?)</span\s*>$", 1)
    return rows.select(
        "page_seq",
        F.col("position").cast("int").alias("position"),
        F.when(href.startswith("/"), F.concat(F.lit(base_url), href)).otherwise(href).alias("url"),
        text.strip_edges(decode_entities(F.regexp_replace(name, _TAG, ""))).alias("name"),
        "category",
    )


def upsert_links(links: DataFrame) -> DataFrame:
    """One row per URL: the last write (greatest ``seq``) wins."""
    seq = (F.col("page_seq") * 10000 + F.col("position")).cast("bigint")
    rows = links.withColumn("seq", seq)
    best = rows.groupBy("url").agg(F.max_by(F.struct("name", "category", "seq"), "seq").alias("w"))
    return best.select("url", "w.name", "w.category", "w.seq")
