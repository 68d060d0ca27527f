"""Categories learned from the catalogue, for products that have none.

Naive Bayes over the words of name and brand: counts per word and category
are an aggregation, scoring is a join on the word and a sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions import text

GENERAL = 9


def _words(products: DataFrame) -> DataFrame:
    """One row per product and distinct word; brand words count apart."""
    name = F.split(text.normalize_name(F.col("name")), " ")
    brand = F.when(~text.is_missing(F.col("brand")), F.split(text.normalize_name(F.col("brand")), " "))
    branded = F.transform(F.coalesce(brand, F.array().cast("array<string>")), lambda w: F.concat(F.lit("brand "), w))
    return products.withColumn("word", F.explode(F.array_distinct(F.concat(name, branded))))


def predict_categories(catalog: DataFrame) -> DataFrame:
    """A learned category for every product whose ``category_id`` is null.

    Equal scores go to the lower id. If no product has a category, all get the
    general one.
    """
    known = catalog.where("category_id IS NOT NULL").select("category_id", "name", "brand")
    open_products = catalog.where("category_id IS NULL").select("product_id", "name", "brand")
    counts = _words(known).groupBy("word", "category_id").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = counts.select(F.count_distinct("word")).scalar()
    totals = counts.groupBy("category_id").agg(F.sum("n").alias("words"))
    # One row per category.
    categories = known.groupBy("category_id").agg(F.count(F.lit(1)).alias("products")).join(totals, "category_id").select(
        "category_id", F.log("products").alias("prior"), F.log(F.col("words") + vocabulary).alias("all_words")).collect()
    if not categories:
        return open_products.select("product_id", F.lit(GENERAL).alias("category_id"))
    each = F.array(*(F.struct(F.lit(r[0]).alias("category_id"), F.lit(r[1]).alias("prior"), F.lit(r[2]).alias("all_words")) for r in categories))
    words = _words(open_products).select("product_id", "word").join(counts.select("word").distinct(), "word", "left_semi")
    lengths = words.groupBy("product_id").agg(F.count(F.lit(1)).alias("length"))
    hits = words.join(counts, "word").groupBy("product_id", "category_id").agg(F.sum(F.log(F.col("n") + 1)).alias("hits"))
    scored = (
        open_products.select("product_id").join(lengths, "product_id", "left")
        .select("product_id", "length", F.explode(each).alias("c")).select("product_id", "length", "c.*")
        .join(hits, ["product_id", "category_id"], "left")
    )
    score = F.col("prior") + F.coalesce("hits", F.lit(0.0)) - F.coalesce("length", F.lit(0)) * F.col("all_words")
    # Rounded, so that the order of summing decides nothing.
    best = F.max(F.struct(F.round(score, 6).alias("score"), (-F.col("category_id")).alias("neg")))
    return scored.groupBy("product_id").agg(best.alias("best")).select(
        "product_id", (-F.col("best.neg")).cast("int").alias("category_id"))


def withheld_accuracy(catalog: DataFrame) -> DataFrame:
    """One row: how many of a withheld fifth of the categories are predicted as stored."""
    known = catalog.where("category_id IS NOT NULL").select("product_id", "name", "brand", "category_id")
    withheld = F.pmod(F.xxhash64("product_id"), F.lit(5)) == 0
    hidden = known.withColumn("category_id", F.when(~withheld, F.col("category_id")))
    stored = known.select("product_id", F.col("category_id").alias("stored"))
    return predict_categories(hidden).join(stored, "product_id").agg(
        F.count(F.lit(1)).alias("withheld"), F.count_if(F.col("category_id") == F.col("stored")).alias("as_stored"))
