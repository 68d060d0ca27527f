"""Dividing documents into shards of near equal size by their metadata.

A k-d tree over the metadata: the rows of a node are cut at the weighted
median of the dimension along which they spread widest, until each leaf holds
one shard's share of the bytes. Medians come from sums over bins, refined
where the median lies, so no task sees more than partial sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.numbering import number_within
from gondola.session import keep

BIN_BITS = 12
# A cut may miss its share by this part of a node's bytes.
TOLERANCE = 0.0005
VALUE_BITS, TIE_BITS = 31, 32


@dataclass
class Node:
    """Shards ``first`` to ``first + many - 1``; split at ``cut`` once known."""

    number: int
    first: int
    many: int
    dimension: str = ""
    low: int = 0
    high: int = 0
    below: float = 0.0
    total: float = 0.0
    cut: int | None = None
    left: Node | None = None
    right: Node | None = None

    def wanted(self) -> float:
        return self.total * (self.many // 2) / self.many

    def shift(self) -> int:
        return max(0, (self.high - self.low).bit_length() - BIN_BITS)


def place(node: Node, leaf: str) -> Column:
    """The node or shard that each row falls into."""
    if node.left is None:
        return F.lit(node.number if leaf == "number" else node.first)
    return F.when(F.col(node.dimension) <= node.cut, place(node.left, leaf)).otherwise(place(node.right, leaf))


def coordinates(rows: DataFrame, dimensions: list[str], tie: Column) -> DataFrame:
    """Replace each dimension by a key that orders rows by it, then by ``tie``.

    Values are scaled to their range over all rows; nulls come first.
    """
    ranges = rows.agg(*(f(d).cast("double").alias(f"{n}_{d}") for d in dimensions for n, f in (("low", F.min), ("high", F.max)))).first()
    keys = {}
    for d in dimensions:
        low, high = ranges[f"low_{d}"] or 0.0, ranges[f"high_{d}"] or 0.0
        scaled = (F.col(d).cast("double") - low) / ((high - low) or 1.0) * ((1 << VALUE_BITS) - 2) + 1
        value = F.coalesce(F.floor(scaled), F.lit(0)).cast("long")
        keys[d] = F.shiftleft(value, TIE_BITS) + tie.bitwiseAND((1 << TIE_BITS) - 1)
    return rows.withColumns(keys)


def find_cuts(rows: DataFrame, root: Node, nodes: list[Node], size: str, dimensions: list[str]) -> None:
    """Set dimension and cut of every node of one level."""
    by_number = {n.number: n for n in nodes}
    at = place(root, "number")
    spans = rows.groupBy(at.alias("node")).agg(
        F.sum(size).alias("total"),
        *(f(d).alias(f"{n}_{d}") for d in dimensions for n, f in (("low", F.min), ("high", F.max))),
    )
    for r in spans.collect():
        if node := by_number.get(r["node"]):
            node.dimension = max(dimensions, key=lambda d: r[f"high_{d}"] - r[f"low_{d}"])
            node.low, node.high = r[f"low_{node.dimension}"], r[f"high_{node.dimension}"]
            node.total = float(r["total"])
    for node in nodes:  # without rows
        if not node.dimension:
            node.dimension, node.cut = dimensions[0], 0
    while open_nodes := [n for n in nodes if n.cut is None]:
        bins = F.lit(None).cast("long")
        for n in open_nodes:
            key = F.col(n.dimension)
            bins = F.when((at == n.number) & key.between(n.low, n.high), F.shiftright(key - n.low, n.shift())).otherwise(bins)
        sums = (
            rows.select(at.alias("node"), bins.alias("bin"), size).where("bin IS NOT NULL")
            .groupBy("node", "bin").agg(F.sum(size).alias("bytes")).orderBy("node", "bin").collect()
        )
        for n in open_nodes:
            below = n.below
            for r in (r for r in sums if r["node"] == n.number):
                start = n.low + (r["bin"] << n.shift())
                end = min(n.high, start + (1 << n.shift()) - 1)
                if below + r["bytes"] >= n.wanted():
                    break
                below += r["bytes"]
            if start == end or r["bytes"] <= TOLERANCE * n.total:
                nearer = below + r["bytes"] - n.wanted() < n.wanted() - below
                n.cut = end if nearer else start - 1
            else:
                n.low, n.high, n.below = start, end, below


def split_by_metadata(rows: DataFrame, dimensions: list[str], size: str, tie: Column, shards: int) -> DataFrame:
    """Add ``shard``, from 0, so that the sums of ``size`` are near equal.

    ``rows`` is read several times: pass a stored table. Rows that agree in a
    dimension are told apart by ``tie``, so one frequent value never outweighs
    a shard. Shards stay empty when there are fewer rows than shards.
    """
    keyed = coordinates(rows.withColumns({f"key_{d}": F.col(d) for d in dimensions}), [f"key_{d}" for d in dimensions], tie)
    root = Node(0, 0, shards)
    level, count = [root] if shards > 1 else [], 1
    while level:
        find_cuts(keyed, root, level, size, [f"key_{d}" for d in dimensions])
        for n in level:
            half = n.many // 2
            n.left, n.right = Node(count, n.first, half), Node(count + 1, n.first + half, n.many - half)
            count += 2
        level = [c for n in level for c in (n.left, n.right) if c.many > 1]
    return keyed.withColumn("shard", place(root, "first").cast("int")).drop(*(f"key_{d}" for d in dimensions))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of every document; a null text has no bytes.

    Dimensions are arrival (``doc_id``), size, source and language, the last
    two by checksum. Every document weighs its bytes and one more.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.crc32("source").alias("source_code"), F.crc32("lang").alias("lang_code"),
    )
    tie = F.xxhash64("doc_id", "text_crc32")
    placed = split_by_metadata(keep(rows, "shard-rows"), ["doc_id", "size", "source_code", "lang_code"], "size", tie, shards)
    return number_within(placed, ["shard"], ["doc_id", "text_crc32"], "slot")
