"""Streaming ingestion of the raw feed and a running per-customer activity profile.

Both queries keep their progress in a checkpoint folder, so a restart after a
stop resumes from the last committed batch: the file sink and the batch-keyed
profile writes are idempotent, and no row is lost or counted twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.sources.scores import input_key
from cardpulse.sources.transactions import CLEAN_COLUMNS, RAW_SCHEMA, clean, read_partitioned

ENTITY = "customer_id"
PROFILE = ("rows", "valid_rows", "amount_sum", "first_time", "last_time")
STORED = (f"{ENTITY} bigint, rows bigint, valid_rows bigint, amount_sum double, first_time timestamp_ntz, "
          "last_time timestamp_ntz, whole boolean, batch_id bigint")


def feed_key(spark: SparkSession, table: str) -> str:
    """A key for the feed in ``table``. A folder stays the same feed while files are added; a single file that was replaced is another feed."""
    file = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table).select("path").first()
    if file and file["path"].endswith("/" + table.rsplit("/", 1)[-1]):
        return input_key(spark, table)
    return hashlib.sha1(table.encode()).hexdigest()[:16]


def stream_raw(spark: SparkSession, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw feed as a stream of the Parquet table ``table``, one file or a folder of part files."""
    r = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may name a single file; a plain path has to be a folder.
    return r.parquet(f"{table[:-1]}[{table[-1]}]")


def ingest(raw_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Append the cleaned stream to a table partitioned by split; returns the query."""
    w = (clean(raw_stream).select(CLEAN_COLUMNS).writeStream.format("parquet")
         .partitionBy("split").option("checkpointLocation", checkpoint).outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(table)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return read_partitioned(spark, table)


def activity_updates(raw_stream: DataFrame) -> DataFrame:
    """Running per-customer counts, amount sum and first and last valid time.

    There is no watermark: a row is counted however late it arrives, and may
    move a customer's first time.
    """
    tx = clean(raw_stream)
    return tx.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("rows"), F.count("tr_datetime").alias("valid_rows"),
        F.sum("amount").alias("amount_sum"),
        F.min("tr_datetime").alias("first_time"), F.max("tr_datetime").alias("last_time"))


def _updates(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The stored rows, from batches before ``before`` if given, that hold every customer's latest.

    They begin at a whole profile before the newest batch, since that may still be being written."""
    stored = spark.read.schema(STORED).parquet(table)
    end = before if before is not None else stored.agg(F.max("batch_id")).first()[0]
    start = stored.where(F.col("whole") & (F.col("batch_id") < end)).agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0]
    rows = stored.where(F.col("batch_id") >= start).drop("whole")
    return rows if before is None else rows.where(F.col("batch_id") < before)


def _latest(updates: DataFrame) -> DataFrame:
    rows = updates.groupBy(ENTITY).agg(F.max_by(F.struct(*PROFILE), "batch_id").alias("_r"))
    return rows.select(ENTITY, "_r.*")


def profile_sink(table: str, whole_every: int = 20):
    """A batch writer that stores each micro-batch's updated rows under its batch id.

    Every ``whole_every`` batches it stores the whole profile, one row per
    customer, so that readers need no older batches. Re-running a batch after a
    failure overwrites that batch's folder only.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        whole = batch_id > 0 and batch_id % whole_every == 0
        if whole:
            earlier = _updates(batch.sparkSession, table, batch_id)
            batch = _latest(earlier.unionByName(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))))
        batch.withColumn("whole", F.lit(whole)).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def track_activity(raw_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, whole_every: int = 20):
    """Keep the activity profile in update mode; returns the query."""
    w = (activity_updates(raw_stream).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).foreachBatch(profile_sink(table, whole_every)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_activity(spark: SparkSession, table: str) -> DataFrame:
    """The current profile: each customer's row from the latest batch that updated it."""
    return _latest(_updates(spark, table)).withColumn("amount_sum", F.coalesce("amount_sum", F.lit(0.0)))
