"""Readers and writers for the lake's Parquet tables.

Every read declares its schema; every write goes to a new snapshot path chosen
by the caller, so a job never overwrites the input it is reading.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gondola import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one lake table from ``base`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def scan_listings(
    spark: SparkSession, path: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read bronze listing documents of both schema generations.

    Older documents carry only ``legacy_price``/``legacy_collected_at`` and no
    history; newer ones carry the current fields and an embedded history. With
    the declared schema, whatever a file lacks reads as null, so a missing
    history stays null and remains distinct from an empty one. ``columns``
    projects the scan (pruned at the Parquet reader).
    """
    df = spark.read.schema(schemas.LISTING_STATE).parquet(path)
    if columns:
        df = df.select(*columns)
    return df


def write_snapshot(
    df: DataFrame, path: str, partition_by: Iterable[str] | None = None
) -> None:
    """Write ``df`` as a new immutable snapshot at ``path``.

    The write fails if the path exists, so a snapshot is never replaced in
    place; retried tasks rewrite only their own files.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def has_plain_files(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists and holds data files outside partitions."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and any(
        f.isFile() and not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(folder)
    )


def append_to(df: DataFrame, path: str, partition_by: Iterable[str] | None = None) -> None:
    """Append rows to a table directory (new files only).

    A table that exists keeps its layout: with partition folders beside plain
    files, Spark would read the folders alone and hide the older rows.
    """
    writer = df.write.mode("append")
    if partition_by and not has_plain_files(df.sparkSession, path):
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
