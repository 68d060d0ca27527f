"""Naming the groups that links between keys form."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.operators.components import components
from gondola.session import keep


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its group."""
    roots = np.full(len(linked), -1)
    for start in range(len(linked)):
        if roots[start] < 0:
            front = np.array([start])
            while len(front):
                roots[front] = start
                front = np.flatnonzero(linked[front].any(axis=0) & (roots < 0))
    return roots


def label_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """Group and number of links of every member.

    ``members`` has id and key, where rows with equal keys are copies; a null
    key stands alone. ``links`` has key, n_links and root: partial counts of a
    key's links, and a key it is linked with. Adds ``group_id`` and
    ``group_key``, the smallest id of the group with its key, and ``n_links``,
    0 without links.
    """
    links = keep(links, "links")
    counts = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    roots = components(links.select(F.col("key").alias("node"), "root"))
    found = keep(
        counts.join(roots.select(F.col("node").alias("key"), "root"), "key", "left")
        .select("key", "n_links", F.coalesce("root", "key").alias("root")), "groups",
    )
    alone = members.where("key IS NULL").withColumns({"group_id": F.col("id"), "group_key": F.col("key"), "n_links": F.lit(0).cast("long")})
    placed = members.where("key IS NOT NULL").join(found, "key", "left").withColumns({
        "root": F.coalesce("root", "key"), "n_links": F.coalesce("n_links", F.lit(0)).cast("long"),
    })
    first = placed.groupBy("root").agg(F.min(F.struct("id", "key")).alias("first"))
    named = placed.join(first, "root").withColumns({"group_id": F.col("first.id"), "group_key": F.col("first.key")})
    return named.select(*alone.columns).unionByName(alone)
