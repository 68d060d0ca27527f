"""Order-dependent steps that stay balanced when one key is very large.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key in
one task. A single listing may hold a third of all offers, so the previous
row of each row is found in time chunks instead:

1. give every row a chunk that is contiguous in the sort order (by default
   the minute of the first order column), so a hot key is spread over many
   (key, chunk) groups, each holding only the rows of one minute;
2. take ``lag`` inside each (key, chunk);
3. patch the first row of a chunk with the last row of the key's previous
   chunk, read from a narrow table with one row per (key, chunk); even the
   hottest key has at most one such row per minute of its history.

The chunk is a pure function of the row, so retries and recomputation give
the same assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def time_chunk(col: str, width_micros: int = MICROS_PER_MINUTE) -> Column:
    """Whole ``width_micros`` periods since the epoch of a timestamp column."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(width_micros))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str | Sequence[str],
    chunk: Column | None = None,
    per_key: DataFrame | None = None,
) -> DataFrame:
    """Add ``prev_<value>`` (the value of the previous row of the same key in
    ``order``) for each value, and ``is_first`` (true on the key's first row).

    The columns of ``per_key``, one row per key, are added too. They travel
    with the narrow rows per (key, chunk), so a hot key stays spread out.

    ``chunk`` must not decrease along ``order`` within a key; it defaults to
    the minute of ``order[0]``. Identical copies are adjacent and see each other
    as previous rows.
    """
    values = [value] if isinstance(value, str) else list(value)
    chunk = time_chunk(order[0]) if chunk is None else chunk
    local = df.withColumn("_chunk", F.coalesce(chunk, F.lit(-(2**62)).cast("bigint")))
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    local = local.withColumns({"_prev": F.lag(F.struct(*values)).over(w), "_pos": F.row_number().over(w)})
    tails = local.groupBy(*keys, "_chunk").agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_tail")
    )
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    heads = tails.select(
        *keys,
        "_chunk",
        F.lag("_tail").over(by_chunk).alias("_prev_tail"),
        (F.row_number().over(by_chunk) == 1).alias("_first_chunk"),
    )
    if per_key is not None:
        heads = heads.join(per_key, list(keys), "left")
    out = local.join(heads, [*keys, "_chunk"], "left")
    first_in_chunk = F.col("_pos") == 1
    return out.withColumns(
        {
            **{f"prev_{v}": F.when(first_in_chunk, F.col("_prev_tail")[v]).otherwise(F.col("_prev")[v]) for v in values},
            "is_first": first_in_chunk & F.col("_first_chunk"),
        }
    ).drop("_chunk", "_prev", "_pos", "_prev_tail", "_first_chunk")
