"""Keyed tables that micro-batches update bucket by bucket.

A micro-batch touches few keys of a large table. The rows are dealt to a fixed
number of buckets by their key. A batch reads only the buckets its keys are in,
writes these anew, and then a manifest: one row per bucket that names the
folder the bucket lies in. All other buckets keep their files.

    <root>/data/<batch>-<attempt>/bucket=<n>/     rows
    <root>/manifests/batch=<n>/attempt=<id>/      folder of every bucket

A batch counts once its manifest is complete. A batch that broke off leaves
files no manifest names, and is repeated from the manifest before it. Nothing is
ever replaced in place or deleted, so readers of an older manifest go on.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "bucket int, buckets int, folder string"
# The batch number of a table's first rows, before any micro-batch.
START = -1


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a file pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def new_attempt(folder: str, batch_id: int) -> str:
    """A new folder for the output of one attempt at a micro-batch."""
    return f"{folder}/batch={batch_id:010d}/attempt={uuid.uuid4().hex}"


def committed_attempts(spark: SparkSession, folder: str, batch_id: int | None = None) -> dict[int, str]:
    """The first complete attempt of every micro-batch below ``folder``, or of one."""
    batch = "*" if batch_id is None else f"{batch_id:010d}"
    attempts = [p.removesuffix("/_SUCCESS") for p in _matching(spark, f"{folder}/batch={batch}/attempt=*/_SUCCESS")]
    return {int(a.split("/batch=")[-1].split("/")[0]): a for a in sorted(attempts, reverse=True)}


@dataclass(frozen=True)
class BucketedTable:
    """A table below ``root`` whose rows are found by the bucket of their ``keys``.

    The number of buckets is fixed when the table is started. Choose it so that
    one bucket fits a task: 64 suit some ten million rows.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: Sequence[str]
    buckets: int = 64

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def has(self, batch_id: int) -> bool:
        """Whether a micro-batch is complete."""
        return bool(committed_attempts(self.spark, f"{self.root}/manifests", batch_id))

    def next_batch(self) -> int:
        """The number of the first micro-batch that is not complete yet."""
        return max(committed_attempts(self.spark, f"{self.root}/manifests"), default=START - 1) + 1

    def folders(self, batch_id: int | None = None) -> dict[int, str]:
        """The folder of each bucket after a micro-batch, the latest by default."""
        found = committed_attempts(self.spark, f"{self.root}/manifests", batch_id)
        if not found:
            raise FileNotFoundError(f"no manifest of micro-batch {batch_id} below {self.root}")
        rows = self.spark.read.schema(MANIFEST).parquet(found[max(found)]).collect()
        if any(r["buckets"] != self.buckets for r in rows):
            raise ValueError(f"{self.root} has {rows[0]['buckets']} buckets, not {self.buckets}")
        return {r["bucket"]: r["folder"] for r in rows}

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.root}/{f}" for f in folders))

    def read(self) -> DataFrame:
        """All rows after the latest complete micro-batch."""
        return self._read(list(self.folders().values()))

    def read_beside(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The buckets that the keys of ``rows`` are in, as the batch before ``batch_id`` left them."""
        folders = self.folders(batch_id - 1)
        touched = {r[0] for r in rows.select(self.bucket()).distinct().collect()}
        return self._read([folder for bucket, folder in folders.items() if bucket in touched])

    def start(self, rows: DataFrame) -> None:
        """Store the first rows, unless the table has been started before."""
        if not self.has(START):
            self._write(START, rows, {})

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Replace the buckets of ``rows``, which must hold all rows these buckets keep."""
        self._write(batch_id, rows, self.folders(batch_id - 1))

    def _write(self, batch_id: int, rows: DataFrame, others: dict[int, str]) -> None:
        data = f"data/{batch_id:010d}-{uuid.uuid4().hex}"
        dealt = rows.withColumn("bucket", self.bucket()).hint("rebalance", F.col("bucket"))
        dealt.write.partitionBy("bucket").parquet(f"{self.root}/{data}")
        names = [path.rsplit("/", 1)[1] for path in _matching(self.spark, f"{self.root}/{data}/bucket=*")]
        folders = others | {int(name.removeprefix("bucket=")): f"{data}/{name}" for name in names}
        manifest = self.spark.createDataFrame([(b, self.buckets, f) for b, f in folders.items()], MANIFEST)
        manifest.coalesce(1).write.parquet(new_attempt(f"{self.root}/manifests", batch_id))
