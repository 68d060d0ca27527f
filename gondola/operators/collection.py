"""How complete the collection runs are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gondola.operators.history import priced_offers

SHELF = ["market", "category"]
USUAL_RUNS = 8


def _median(values: Column) -> Column:
    """The exact median of an array of numbers, null if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    lower, upper = (F.try_element_at(ordered, F.floor((n + i) / 2).cast("int")) for i in (1, 2))
    return F.when(n > 0, (lower + upper) / 2)


def collection_shortfalls(offers: DataFrame, usual_runs: int = USUAL_RUNS) -> DataFrame:
    """The listings of every shelf (market and category) in every run, and whether they fall short.

    A failed page ends a category without stopping its run, so a shelf that has
    less than half its usual listings was probably cut short. ``usual`` is the
    median over the latest ``usual_runs`` earlier runs that found the shelf.

    Offers are first reduced to one row per shelf and run. Each of these also
    answers for the runs after it that missed the shelf.
    """
    priced = priced_offers(offers)
    found = priced.groupBy(*SHELF, "run_id").agg(F.count_distinct("source_id").alias("found"))
    # One short string per collection run.
    runs = priced.select("run_id").distinct().agg(F.collect_set("run_id")).scalar()
    by_run = Window.partitionBy(*SHELF).orderBy("run_id")
    spans = found.select(
        *SHELF, "found", F.col("run_id").alias("seen_in"), F.lead("run_id").over(by_run).alias("next_seen"),
        _median(F.collect_list("found").over(by_run.rowsBetween(-usual_runs, -1))).alias("usual_before"),
        _median(F.collect_list("found").over(by_run.rowsBetween(1 - usual_runs, 0))).alias("usual_after"),
    ).withColumn("runs", runs)
    in_span = F.filter("runs", lambda r: (r >= F.col("seen_in")) & (F.col("next_seen").isNull() | (r < F.col("next_seen"))))
    here = F.col("run_id") == F.col("seen_in")
    return (
        spans.withColumn("run_id", F.explode(in_span))
        .withColumns({
            "listings": F.when(here, F.col("found")).otherwise(F.lit(0).cast("bigint")),
            "usual": F.when(here, F.col("usual_before")).otherwise(F.col("usual_after")),
        })
        .select(*SHELF, "run_id", "listings", "usual",
                F.coalesce(F.col("listings") < F.col("usual") / 2, F.lit(False)).alias("short"))
    )
