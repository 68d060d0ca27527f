"""Structured Streaming versions of the merge and the two price syncs.

Each job reads a directory of files as they arrive, keeps its progress in a
checkpoint below the shared checkpoint folder, and writes idempotently, so a
restarted query neither loses nor repeats output:

* :func:`merge_offer_stream` folds offer files into the listing state. A
  micro-batch rewrites only the buckets of the state that its offers touch.
* :func:`changed_price_stream` keeps the last price per (product, market) in
  such buckets, too, and emits a fact for every change.
* :func:`daily_price_stream` is a watermarked one-day tumbling window with one
  day of allowed lateness; append mode emits closed days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gondola import schemas
from gondola.operators import history
from gondola.operators.catalog import publishable
from gondola.operators.dimensions import with_market_id
from gondola.operators.ordering import with_previous
from gondola.operators.prices import latest_prices
from gondola.session import shared_dir
from gondola.streaming.buckets import BucketedTable, committed_attempts, new_attempt

# The state of the merge also keeps the newest offer's place in the log.
MERGE_STATE = StructType([*schemas.LISTING_STATE.fields, StructField("last_seq", LongType())])


def merge_offer_stream(
    spark: SparkSession,
    offers_dir: str,
    initial_state: str,
    state_root: str,
    checkpoint: str | None = None,
    files_per_batch: int = 1,
    buckets: int = 64,
) -> DataFrame:
    """Fold offer files into the listing state; returns the state after them.

    Runs until the files present at start are processed (``availableNow``). The
    first run copies ``initial_state`` into ``buckets`` buckets below
    ``state_root``; later runs must name the same number.
    """
    checkpoint = checkpoint or f"{shared_dir(spark)}/merge-offers-checkpoint"

    def state_table(session: SparkSession) -> BucketedTable:
        return BucketedTable(session, state_root, MERGE_STATE, history.LISTING_KEY, buckets)

    def fold(batch: DataFrame, batch_id: int) -> None:
        table = state_table(batch.sparkSession)
        if not table.has(batch_id):
            offers = history.priced_offers(batch)
            state = table.read_beside(offers, batch_id)
            table.commit(batch_id, history.merge_listings(state, offers, keep_seq=True))

    state_table(spark).start(spark.read.schema(MERGE_STATE).parquet(initial_state))
    stream = (
        spark.readStream.schema(schemas.OFFER_LOG)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(offers_dir)
    )
    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state_table(spark).read()


PRICE_KEY = ["product_id", "market_id"]
LAST_PRICE = StructType([schemas.PRICE_FACTS[c] for c in [*PRICE_KEY, "price", "collected_at"]])


def price_moves(rows: DataFrame, last: DataFrame) -> DataFrame:
    """The rows that are newer than their key's last price and change it.

    ``rows`` has one price per (product, market) and time, ``last`` one per
    (product, market). A key without a last price begins with a change.
    """
    known = last.select(*PRICE_KEY, F.col("price").alias("last_price"), F.col("collected_at").alias("last_time"))
    seen = with_previous(rows, PRICE_KEY, ["collected_at"], ["price", "collected_at"], per_key=known)
    newer = F.col("last_time").isNull() | (F.col("collected_at") > F.col("last_time"))
    follows_last = F.col("is_first") | (F.col("prev_collected_at") <= F.col("last_time"))
    before = F.when(follows_last, F.col("last_price")).otherwise(F.col("prev_price"))
    return seen.where(newer & ~F.col("price").eqNullSafe(before)).select(*rows.columns)


def newest_prices(rows: DataFrame, last: DataFrame) -> DataFrame:
    """The last price per (product, market) after ``rows``; at equal times the known one stays."""
    both = last.withColumn("known", F.lit(True)).unionByName(rows.withColumn("known", F.lit(False)))
    newest = F.max_by(F.struct("price", "collected_at"), F.struct("collected_at", "known"))
    return both.groupBy(*PRICE_KEY).agg(newest.alias("newest")).select(*PRICE_KEY, "newest.*")


def changed_price_stream(
    spark: SparkSession,
    listings_dir: str,
    markets: DataFrame,
    facts: DataFrame,
    output: str,
    checkpoint: str | None = None,
    as_of=None,
    files_per_batch: int = 1,
    buckets: int = 64,
) -> DataFrame:
    """Emit a fact whenever a product's price in a market changes.

    Listing files are read as a stream. The last price of each (product,
    market) is kept in buckets below ``output``, beginning with the latest
    published facts. Of listings with the same product, market and time, the
    smallest ``source_id`` counts. The rows of one product are compared in
    pieces of a minute, so their number doesn't matter. Returns all facts
    emitted so far, each once however often a batch was tried.
    """
    checkpoint = checkpoint or f"{shared_dir(spark)}/changed-prices-checkpoint"

    def last_prices(session: SparkSession) -> BucketedTable:
        return BucketedTable(session, f"{output}/last_prices", LAST_PRICE, PRICE_KEY, buckets)

    def fold(batch: DataFrame, batch_id: int) -> None:
        table = last_prices(batch.sparkSession)
        if table.has(batch_id):
            return
        first = F.min_by("price", F.struct("source_id", "price")).alias("price")
        rows = batch.groupBy(*PRICE_KEY, "collected_at").agg(first).select(*LAST_PRICE.names).persist()
        last = table.read_beside(rows, batch_id)
        price_moves(rows, last).write.parquet(new_attempt(f"{output}/changes", batch_id))
        table.commit(batch_id, newest_prices(rows, last))
        rows.unpersist()

    last_prices(spark).start(latest_prices(facts).select(*LAST_PRICE.names))
    stream = (
        spark.readStream.schema(schemas.LISTING_STATE)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(listings_dir)
    )
    as_of_col = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    rows = with_market_id(publishable(stream, as_of_col), markets, "inner").select(
        "product_id", F.col("market_id").cast("int").alias("market_id"), "source_id",
        F.col("sync_price").alias("price"), F.col("sync_time").alias("collected_at"),
    )
    query = (
        rows.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    changes = list(committed_attempts(spark, f"{output}/changes").values())
    return spark.read.schema(LAST_PRICE).parquet(*changes) if changes else spark.createDataFrame([], LAST_PRICE)


def daily_price_stream(
    spark: SparkSession,
    listings_dir: str,
    catalog: DataFrame,
    markets: DataFrame,
    facts: DataFrame,
    output: str,
    checkpoint: str | None = None,
    lateness: str = "1 day",
    files_per_batch: int = 1,
) -> DataFrame:
    """First price per product, market and UTC day, emitted once the day closes.

    A day closes when the largest event time seen passes its end by the
    allowed lateness; rows for a closed day are dropped. End of input is
    signalled by a listing row from no known market whose time lies past
    every open day: it moves the watermark and is dropped by the market join.
    """
    checkpoint = checkpoint or f"{shared_dir(spark)}/daily-prices-checkpoint"
    stream = (
        spark.readStream.schema(schemas.LISTING_STATE)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(listings_dir)
        .withWatermark("collected_at", lateness)
    )
    products = catalog.select(F.col("name").alias("name_key"), "product_id")
    rows = stream.where(F.col("price").isNotNull() & (F.col("price") != 0)).withColumn(
        "name_key", F.coalesce(F.when(F.col("name_norm") != "", F.col("name_norm")), F.when(F.col("name") != "", F.col("name")))
    )
    rows = with_market_id(rows, markets, "inner").join(products, "name_key")
    # Days that already hold a published fact emit nothing: their rows are
    # dropped by a stream-static anti join before the windowed aggregation.
    have = facts.select("product_id", "market_id", F.to_date("collected_at").alias("day")).distinct()
    rows = rows.withColumn("day", F.to_date("collected_at")).join(
        have, ["product_id", "market_id", "day"], "left_anti"
    )
    days = rows.groupBy(
        "product_id", F.col("market_id").cast("int").alias("market_id"),
        F.window("collected_at", "1 day").alias("w"),
    ).agg(F.min(F.struct("collected_at", "price", "source_id")).alias("b"))
    out = days.select(
        "product_id", "market_id", F.to_date(F.col("w.start")).alias("day"),
        F.col("b.price").alias("price"), F.col("b.collected_at").alias("collected_at"),
    )
    query = (
        out.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(
        "product_id string, market_id int, day date, price decimal(12,2), collected_at timestamp"
    ).parquet(output)
