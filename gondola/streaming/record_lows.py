"""Alerts for listings that are offered below their lowest price so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gondola import schemas
from gondola.operators.history import LISTING_KEY, priced_offers
from gondola.session import shared_dir
from gondola.streaming.buckets import BucketedTable, committed_attempts, new_attempt

LOWS = StructType([*(schemas.OFFER_LOG[c] for c in LISTING_KEY), StructField("low", schemas.MONEY)])
ALERTS = StructType([
    *(schemas.OFFER_LOG[c] for c in ["seq", *LISTING_KEY, "collected_at", "price"]), StructField("previous_low", schemas.MONEY),
])
# Offers of one listing are compared in pieces of so many places in the log.
PIECE = 65_536


def record_lows(offers: DataFrame, lows: DataFrame) -> DataFrame:
    """The offers that are cheaper than all before them in the log and than ``lows``.

    ``lows`` has at most one row per listing. A listing with very many offers
    is compared in pieces, each of which is handed the lowest price before it.
    """
    offers = offers.withColumn("piece", F.floor(F.col("seq") / PIECE))
    in_piece = Window.partitionBy(*LISTING_KEY, "piece").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*LISTING_KEY).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = offers.groupBy(*LISTING_KEY, "piece").agg(F.min("price").alias("lowest"))
    handed = pieces.withColumn("handed", F.min("lowest").over(earlier)).join(lows, LISTING_KEY, "left").select(
        *LISTING_KEY, "piece", F.least("handed", "low").alias("handed"))
    seen = offers.withColumn("lowest", F.min("price").over(in_piece)).join(handed, [*LISTING_KEY, "piece"])
    found = seen.withColumn("previous_low", F.least("lowest", "handed")).where(F.col("price") < F.col("previous_low"))
    return found.select(*ALERTS.names).dropDuplicates(["seq"])


def record_low_stream(
    spark: SparkSession,
    offers_dir: str,
    listings: DataFrame,
    output: str,
    checkpoint: str | None = None,
    files_per_batch: int = 1,
    buckets: int = 64,
) -> DataFrame:
    """Raise an alert for every offer below its listing's lowest price so far.

    Offer files arrive in the order of the log (``seq``). The lowest price of
    each listing is kept in buckets below ``output``, beginning with the
    ``min_price`` of ``listings``; a micro-batch rewrites only those it touches.
    Runs until the files present at start are processed, and goes on from its
    checkpoint. Returns all alerts so far, each once however often a batch was
    tried.
    """
    checkpoint = checkpoint or f"{shared_dir(spark)}/record-lows-checkpoint"

    def lowest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*LISTING_KEY).agg(F.min("low").alias("low"))

    def low_table(session: SparkSession) -> BucketedTable:
        return BucketedTable(session, f"{output}/lows", LOWS, LISTING_KEY, buckets)

    def fold(batch: DataFrame, batch_id: int) -> None:
        table = low_table(batch.sparkSession)
        if table.has(batch_id):
            return
        offers = priced_offers(batch).select("seq", *LISTING_KEY, "collected_at", "price").persist()
        known = table.read_beside(offers, batch_id)
        record_lows(offers, known).write.parquet(new_attempt(f"{output}/alerts", batch_id))
        table.commit(batch_id, lowest(known.unionByName(offers.select(*LISTING_KEY, F.col("price").alias("low")))))
        offers.unpersist()

    low_table(spark).start(lowest(listings.where("min_price > 0").select(*LISTING_KEY, F.col("min_price").alias("low"))))
    stream = spark.readStream.schema(schemas.OFFER_LOG).option("maxFilesPerTrigger", files_per_batch).parquet(offers_dir)
    query = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    alerts = list(committed_attempts(spark, f"{output}/alerts").values())
    return spark.read.schema(ALERTS).parquet(*alerts) if alerts else spark.createDataFrame([], ALERTS)
