"""Catalogue products that live on under another name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions import text
from gondola.operators.history import LISTING_KEY, priced_offers
from gondola.session import keep


def listing_names(state: DataFrame, offers: DataFrame) -> DataFrame:
    """Every name a listing has or had, once, beside its ``current`` one.

    The current name is the one the listing has once the offers are merged:
    that of its newest offer, if it is newer than the state, else the state's.
    The names are stored when this is called, as their keys are costly to build.
    """
    old = state.select(*LISTING_KEY, text.first_present(F.col("name_norm"), F.col("name")).alias("name"),
                       F.struct(F.col("collected_at").alias("time"), F.lit(1).alias("stored"), F.lit(None).cast("bigint").alias("seq")).alias("age"))
    new = priced_offers(offers).select(*LISTING_KEY, "name", F.struct(
        F.col("collected_at").alias("time"), F.lit(0).alias("stored"), F.col("seq").alias("seq")).alias("age"))
    # One row per listing and name, so that a name's key is built once and a
    # listing with very many offers stays small.
    names = old.unionByName(new).groupBy(*LISTING_KEY, "name").agg(F.max("age").alias("age"))
    names = keep(names.withColumn("name", text.normalize_name(F.col("name"))), "listing-names")
    names = names.withColumn("name", F.when(~text.is_missing(F.col("name")), F.col("name")))
    current = names.groupBy(*LISTING_KEY).agg(F.max_by("name", "age").alias("current"))
    return names.select(*LISTING_KEY, "name").distinct().join(current, LISTING_KEY)


def renamed_products(catalog: DataFrame, state: DataFrame, offers: DataFrame) -> DataFrame:
    """Products whose name no listing has any more, with the name that most of their listings have now."""
    moves = listing_names(state, offers).where("current IS NOT NULL").groupBy("name", "current").agg(
        F.count(F.lit(1)).alias("listings"))
    in_use = moves.select(F.col("current").alias("name")).distinct()
    best = moves.where("name IS NOT NULL").join(in_use, "name", "left_anti").groupBy("name").agg(
        F.min(F.struct((-F.col("listings")).alias("fewer"), F.col("current").alias("new_name"))).alias("best"))
    products = catalog.select("product_id", text.normalize_name(F.col("name")).alias("name"))
    return products.join(best, "name").select(
        "product_id", text.product_id_of(F.col("best.new_name")).alias("new_product_id"),
        "best.new_name", (-F.col("best.fewer")).alias("listings"))
