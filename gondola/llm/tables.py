"""Reading inputs for the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gondola.session import configure

# Texts reach Python workers in Arrow batches; a batch of very long texts
# must still fit beside the worker's own tables.
ROWS_PER_BATCH = 512


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the text operators: the library's, small batches."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")
