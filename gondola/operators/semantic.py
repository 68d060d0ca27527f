"""Products close in meaning: exact nearest embeddings within a category.

Products are compared in blocks of bounded size, and each pair of blocks
returns only the best few per product, so a crowded category is spread over
many tasks and its pairs are never written out.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gondola.operators.embed import DIMENSIONS

# Functions of this module run inside Python workers; pickle them by value
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP_K = 20
BLOCK = 1024
PAIRS = "product_id_a string, product_id_b string, similarity double"


def usable(embedding: Column) -> Column:
    """Whether a vector has all its values, all finite and not all zero."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (F.size(embedding) == DIMENSIONS) & finite & F.exists(embedding, lambda x: x != 0)


def nearest_of(group: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest candidates of each asking product of two blocks."""
    group = group.sort_values("product_id", ignore_index=True)
    units = np.stack(group["embedding"].to_numpy()).astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    asks, ids = group["asks"].to_numpy(), group["product_id"].to_numpy()
    a, b = np.flatnonzero(asks), np.flatnonzero(~asks)
    similarity = np.round(units[a] @ units[b].T, 6)
    similarity[ids[a][:, None] == ids[b]] = -np.inf
    # Stable, so that ties stay in the order of the ids.
    best = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    out = pd.DataFrame({
        "product_id_a": np.repeat(ids[a], best.shape[1]), "product_id_b": ids[b][best].ravel(),
        "similarity": np.take_along_axis(similarity, best, axis=1).ravel(),
    })
    return out[out["similarity"] >= -1.5]


def semantic_equivalents(catalog: DataFrame, k: int = TOP_K, block: int = BLOCK) -> DataFrame:
    """The ``k`` products of the same category with the most similar embedding.

    Cosines are rounded to six places, ties go by product id. Products without
    a category or a usable embedding are left out.
    """
    rows = catalog.where("category_id IS NOT NULL").where(usable(F.col("embedding"))).select("product_id", "category_id", "embedding")
    sizes = rows.groupBy("category_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    dealt = rows.join(sizes, "category_id").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("asks", F.explode(F.array(F.lit(True), F.lit(False))))
    dealt = dealt.select(
        "category_id", "product_id", "embedding", "asks",
        F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("asking"),
        F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("asked"),
    )
    found = dealt.groupBy("category_id", "asking", "asked").applyInPandas(lambda group: nearest_of(group, k), PAIRS)
    order = Window.partitionBy("product_id_a").orderBy(F.desc("similarity"), "product_id_b")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
