"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.session import keep


def components(edges: DataFrame) -> DataFrame:
    """The ``root`` of every ``node`` that has an edge: its group's smallest node.

    ``edges`` has columns node and root. Each round points the neighbours of a
    node at the smallest of them, first the larger neighbours, then the smaller
    ones, until nothing changes. That takes a logarithmic number of rounds, and
    a node with very many neighbours is only ever joined, never collected.
    """
    edges = keep(edges.where("node <> root").select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.unionByName(edges.select(F.col("root").alias("node"), "root").distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = (
            both.join(low, "node").where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct()
        )
        low = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(low, "node").select(F.explode(F.array(
            F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
        )).alias("edge")).select("edge.*")
        edges = keep(smaller.where("node <> root").distinct(), "edges")
