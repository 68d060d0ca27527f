"""A blocked Bloom filter as a table, to thin out rows before an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has this many blocks of 256 bits whatever it holds (2 MB). More
# keys let more false hits through, which the exact join removes.
BLOCKS = 1 << 16
WORDS = [f"filter_word{i}" for i in range(4)]


def filter_bits(key: Column) -> tuple[Column, list[Column]]:
    """The block of a key and the bits it sets in each of the block's words."""
    bits = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("long")

    def bit(i: int) -> Column:
        return F.call_function("shiftleft", one, F.shiftright(bits, 6 * i).bitwiseAND(63).cast("int"))

    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)), [bit(2 * i).bitwiseOR(bit(2 * i + 1)) for i in range(4)]


def bloom_filter(keys: DataFrame) -> DataFrame:
    """One row per used block: the union of the bits of its keys."""
    block, words = filter_bits(F.col("key"))
    return (
        keys.select(block.alias("filter_block"), *(w.alias(n) for w, n in zip(words, WORDS)))
        .groupBy("filter_block").agg(*(F.bit_or(n).alias(n) for n in WORDS))
    )


def possible_hits(probes: DataFrame, keys: DataFrame, others: bool = False) -> DataFrame:
    """The probes whose key may be listed: every listed one, few others.

    With ``others``, the rest: probes whose key is certainly not listed.
    """
    block, words = filter_bits(F.col("key"))
    hit = F.lit(True)
    for word, name in zip(words, WORDS):
        hit = hit & (F.col(name).bitwiseAND(word) == word)
    # At most BLOCKS rows of 40 bytes.
    blocks = F.broadcast(bloom_filter(keys))
    return probes.join(blocks, (block == F.col("filter_block")) & hit, "left_anti" if others else "left_semi")
