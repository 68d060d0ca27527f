"""Finding near copies among vectors by sorting them.

In each of several passes the vectors are ordered by a concatenation of random
hashes (the sides of random planes they lie on), so that similar vectors tend
to stand near each other, and each is compared with its neighbours there. What
is found in any pass joins vectors into groups. Within a group all pairs are
then compared, so links are counted in full however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.components import label_groups, local_roots
from gondola.operators.components import components
from gondola.session import keep

THRESHOLD = 0.95
PASSES = 10
# Sides of planes in one order; the bits below them break ties at random.
PLANES, TIE_BITS = 40, 12
# Vectors are compared with those in their own and the next block of about
# this many in each order.
WINDOW = 2048
# A group is compared in blocks of about this many vectors.
BLOCK_VECTORS = 4096
ROWS_AT_ONCE = 512


def hash_vectors(vectors: DataFrame, passes: int = PASSES) -> DataFrame:
    """Key, components and place in each order; null for vectors without direction.

    Vectors that are null, empty or zero, or that hold null or non-finite
    components, have no direction. Equal vectors have equal keys.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = []
            for vec_id, values in zip(batch["id"], batch["embedding"]):
                vector = np.array([] if values is None else values, dtype=np.float64)
                norm = np.linalg.norm(vector) if np.isfinite(vector).all() else 0.0
                if not len(vector) or not 0 < norm < np.inf:
                    rows.append((vec_id, None, None, None))
                    continue
                size = len(vector)
                if size not in planes:
                    planes[size] = np.random.default_rng(size).standard_normal((passes * PLANES, size))
                packed = vector.tobytes()
                key = xxhash.xxh128_digest(packed)
                sides = (planes[size] @ vector > 0).reshape(passes, PLANES)
                ties = np.array([xxhash.xxh32_intdigest(key, seed=p) >> (32 - TIE_BITS) for p in range(passes)])
                rows.append((vec_id, key, packed, (sides @ (1 << np.arange(PLANES)[::-1]) << TIE_BITS) + ties))
            yield pd.DataFrame(rows, columns=["id", "key", "vector", "places"]).astype({"id": "Int64"})

    return vectors.mapInPandas(run, "id long, key binary, vector binary, places array<long>")


def unit_vectors(packed: pd.Series) -> np.ndarray:
    units = np.frombuffer(b"".join(packed), dtype=np.float64).reshape(len(packed), -1)
    return units / np.linalg.norm(units, axis=1, keepdims=True)


def compare_windows(vectors: DataFrame, borders: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """A ``root`` for each key that is linked with a neighbour in some order.

    ``vectors`` has key, vector and places; ``borders`` the last place of each
    block, one row per order. Each key is named with one that it is linked with
    directly or through others, once per window at most.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            places = np.stack(batch["places"].to_numpy())
            for order, (border, place) in enumerate(zip(borders, places.T)):
                block = np.searchsorted(border, place)
                for ahead in (0, 1):
                    out = batch[["key", "vector"]].assign(order=order, window=block - ahead, ahead=ahead)
                    yield out[out["window"] >= 0]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["ahead", "key"], ignore_index=True)
        own = int((group["ahead"] == 0).sum())
        linked = np.zeros((len(group), len(group)), dtype=bool)
        sizes = group["vector"].str.len().to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            units = unit_vectors(group["vector"].iloc[rows])
            for start in range(0, int((rows < own).sum()), ROWS_AT_ONCE):
                a, b = np.nonzero(units[start:start + ROWS_AT_ONCE] @ units.T >= threshold)
                a, b = rows[a + start], rows[b]
                new = (a < b) & (a < own)
                linked[a[new], b[new]] = True
        linked |= linked.T
        out = pd.DataFrame({"key": group["key"], "root": group["key"].to_numpy()[local_roots(linked)]})
        return out[out["key"] != out["root"]]

    dealt = vectors.select("key", "vector", "places").mapInPandas(
        deal, "key binary, vector binary, order int, window int, ahead int")
    return dealt.groupBy("order", "window").applyInPandas(compare, "key binary, root binary")


def count_links(vectors: DataFrame, groups: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links of each key within its group, in partial counts.

    ``vectors`` has key, copies and vector, ``groups`` the root of each node. A
    large group is cut into blocks, and each pair of blocks is compared by a
    task of its own. Links are counted, never listed.
    """

    def count(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["block", "key"], ignore_index=True)
        units, copies = unit_vectors(group["vector"]), group["copies"].to_numpy().astype(np.float64)
        across = group["first"].iloc[0] != group["second"].iloc[0]
        left = int((group["block"] == group["first"]).sum())
        counts = np.zeros(len(group))
        for start in range(0, left, ROWS_AT_ONCE):
            a = slice(start, min(left, start + ROWS_AT_ONCE))
            b = slice(left if across else start, None)
            near = units[a] @ units[b].T >= threshold
            if not across:
                near = np.triu(near, 1)  # each pair once
            counts[a] += near @ copies[b]
            counts[b] += copies[a] @ near
        out = pd.DataFrame({"key": group["key"], "n_links": counts.astype(np.int64), "root": group["root"]})
        return out[out["n_links"] > 0]

    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    placed = groups.join(sizes, "root").select(
        F.col("node").alias("key"), "root", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    pairs = vectors.select("key", "copies", "vector").join(placed, "key").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (
        pairs.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
        .groupBy("root", "first", "second").applyInPandas(count, "key binary, n_links long, root binary")
    )


def group_near_vectors(vectors: DataFrame, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """Group vectors whose cosine is at least 0.95.

    One row per row of ``vectors`` (vec_id, embedding): ``n_links``, the other
    vectors linked directly, and ``component_id``, the smallest vec_id linked
    directly or through others. Equal vectors are compared once and all linked
    with each other. Vectors without direction link with nothing, and vectors
    of different length never link.
    """
    hashed = keep(hash_vectors(vectors.select(F.col("vec_id").cast("long").alias("id"), "embedding"), passes), "vectors")
    copies = hashed.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = keep(
        hashed.join(copies.withColumnRenamed("id", "first_id"), "key").where(F.col("id").eqNullSafe(F.col("first_id")))
        .dropDuplicates(["key"]).select("key", "copies", "vector", "places"), "distinct-vectors",
    )
    blocks = -(-distinct.count() // window)
    # As many borders as blocks, in each order.
    shares = F.array(*(F.lit(i / blocks) for i in range(1, blocks))) if blocks > 1 else None
    borders = distinct.agg(*(
        F.percentile_approx(F.col("places")[p], shares, max(10_000, 50 * blocks)).alias(f"order{p}") for p in range(passes)
    )).first() if blocks > 1 else [[]] * passes
    found = keep(compare_windows(distinct, np.array([list(b) for b in borders], dtype=np.int64)), "near-vectors")
    groups = keep(components(found.select(F.col("key").alias("node"), "root")), "vector-groups")
    links = count_links(distinct, groups)
    own = copies.where("copies > 1").select("key", (F.col("copies") - 1).alias("n_links"), F.col("key").alias("root"))
    return label_groups(hashed.select("id", "key"), links.unionByName(own)).select(
        F.col("id").alias("vec_id"), "n_links", F.col("group_id").alias("component_id"))
