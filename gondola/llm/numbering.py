"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def number_within(
    df: DataFrame, groups: list[str], keys: list[str], name: str, parts: int = PARTS
) -> DataFrame:
    """Add ``name``: each row's number within its group, from 0 without gaps.

    A group is dealt into ``parts`` by a hash of ``keys``. Rows are numbered
    within a part and shifted by the sizes of the parts before it, so a group
    that holds most rows still spreads over many tasks. Rows with equal keys
    get different numbers. ``df`` is read twice: pass a stored table. The
    number of groups must be bounded, because the part sizes are broadcast.
    """
    part, first, size = f"{name}_part", f"{name}_first", f"{name}_size"
    dealt = df.withColumn(part, F.pmod(F.xxhash64(*keys), F.lit(parts)))
    before = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        dealt.groupBy(*groups, part).agg(F.count("*").alias(size))
        .select(*groups, part, F.coalesce(F.sum(size).over(before), F.lit(0)).alias(first))
    )
    within = Window.partitionBy(*groups, part).orderBy(*keys)
    return (
        dealt.withColumn(name, F.row_number().over(within) - 1)
        .join(F.broadcast(firsts), [*groups, part])
        .withColumn(name, F.col(name) + F.col(first))
        .drop(part, first)
    )
