"""Families: catalogue products that are one article under different names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions import text
from gondola.operators.catalog import resolve_products
from gondola.operators.components import components

MIN_SCORE = 0.8


def shared_barcodes(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Links (node, root) of products to the smallest one with the same barcode.

    A product's barcodes are its own and those of the listings it is sold as.
    """
    sold = resolve_products(listings, catalog).select("source_id", "market", "product_id")
    eans = sold.join(listings.select("source_id", "market", "ean"), ["source_id", "market"])
    codes = catalog.select("product_id", F.col("barcode").alias("ean")).unionByName(eans.select("product_id", "ean"))
    codes = codes.select("product_id", text.valid_barcode(F.col("ean")).alias("code")).where("code IS NOT NULL").distinct()
    first = codes.groupBy("code").agg(F.min("product_id").alias("root"))
    return codes.join(first, "code").select(F.col("product_id").alias("node"), "root")


def product_families(catalog: DataFrame, edges: DataFrame, listings: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The family of every catalogue product and its number of members.

    Products are linked by an equivalence edge of at least ``min_score`` or by
    a shared barcode; links carry on. A product without links is alone.
    """
    ids = catalog.select("product_id")
    close = edges.where(F.col("score") >= min_score)
    for end in ("product_id_a", "product_id_b"):
        close = close.join(ids.withColumnRenamed("product_id", end), end, "left_semi")
    links = close.select(F.col("product_id_a").alias("node"), F.col("product_id_b").alias("root"))
    roots = components(links.unionByName(shared_barcodes(catalog, listings)))
    named = ids.join(roots.withColumnRenamed("node", "product_id"), "product_id", "left").select(
        "product_id", F.coalesce("root", "product_id").alias("family_id"))
    sizes = named.groupBy("family_id").agg(F.count(F.lit(1)).alias("members"))
    return named.join(sizes, "family_id").select("product_id", "family_id", "members")
