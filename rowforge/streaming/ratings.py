"""Streaming rating deliveries: the current-ratings table and the per-day
delivery summary, maintained as delivery files arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowforge.plans.ratings import (
    CURRENT_COLUMNS,
    CURRENT_SCHEMA,
    merge_current_ratings,
    newest_ratings,
    typed_deliveries,
)
from rowforge.sources.batches import append_rows, read_batches, write_batch

HISTORY_SCHEMA = T.StructType([
    T.StructField("dump_date", T.DateType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("tconst", T.StringType()),
    T.StructField("averageRating", T.StringType()),
    T.StructField("numVotes", T.StringType()),
])
SUMMARY_SCHEMA = T.StructType([
    T.StructField("dump_date", T.DateType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("titles", T.LongType()),
    T.StructField("late_rows", T.LongType()),
    T.StructField("last_received", T.TimestampType()),
])
BATCH_ID = T.StructField("batch_id", T.LongType())
LATE_AFTER = "2 days"  # a delivery received from dump_date + 2 days, 00:00, on is late


def read_deliveries(spark: SparkSession, landing_dir: str, files_per_batch: int = 8) -> DataFrame:
    """A stream of delivery rows from Parquet files landing in ``landing_dir``."""
    return (spark.readStream.schema(HISTORY_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


# --- current ratings -----------------------------------------------------------------


def seed_current(base: DataFrame, table_dir: str) -> None:
    """Store the starting state of the current table: undated base ratings, or the rows of
    ``stored_ratings`` of a table whose many batches shall go on as one in a new folder."""
    append_rows(base, table_dir)


def start_ratings_upsert(deliveries: DataFrame, table_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Apply delivery micro-batches to the stored current-ratings table.

    Each batch is reduced to one winning delivery per title and kept as a folder of its own.
    No row is dropped for lateness: winners are chosen by dump date, so a delivery arriving
    days late never replaces a newer one. A batch replayed after a stop replaces its folder."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        none = batch.sparkSession.createDataFrame([], CURRENT_SCHEMA)
        write_batch(merge_current_ratings(none, typed_deliveries(batch)), table_dir, batch_id)

    writer = deliveries.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The winning row of each title with all that later merges need."""
    return newest_ratings(read_batches(spark, table_dir, CURRENT_SCHEMA))


def current_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored current-ratings table."""
    return stored_ratings(spark, table_dir).select(*CURRENT_COLUMNS)


# --- daily summary -------------------------------------------------------------------


def summarize_days(deliveries: DataFrame) -> DataFrame:
    """Per dump date: distinct deliveries, titles, late rows, last arrival."""
    late = F.col("received_at") >= (F.col("dump_date") + F.expr(f"INTERVAL {LATE_AFTER}")).cast("timestamp_ntz")
    return deliveries.distinct().groupBy("dump_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("tconst").alias("titles"),
        F.count_if(late).alias("late_rows"),
        F.max("received_at").cast("timestamp").alias("last_received"),
    )


def start_daily_summary(deliveries: DataFrame, table_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep a stored summary row per dump date.

    The distinct rows of each micro-batch are kept by dump date, and the summary is
    computed again for the dates of the batch, from the rows of these dates alone."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = os.path.join(table_dir, "deliveries")
        fresh = batch.select(*HISTORY_SCHEMA.fieldNames()).distinct()
        write_batch(fresh, rows, batch_id, "dump_date")
        known = read_batches(batch.sparkSession, rows, T.StructType(HISTORY_SCHEMA.fields + [BATCH_ID]), keep_batch=True)
        dates = [r["dump_date"] for r in known.filter(F.col("batch_id") == batch_id).select("dump_date").distinct().collect()]
        touched = F.col("dump_date").isin([d for d in dates if d])
        touched = touched | F.col("dump_date").isNull() if None in dates else touched
        summary = summarize_days(known.filter(touched & (F.col("batch_id") <= batch_id)).select(*HISTORY_SCHEMA.fieldNames()))
        write_batch(summary, os.path.join(table_dir, "summary"), batch_id)

    writer = deliveries.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored summary: the newest row of each dump date."""
    rows = read_batches(spark, os.path.join(table_dir, "summary"), T.StructType(SUMMARY_SCHEMA.fields + [BATCH_ID]), keep_batch=True)
    newest = rows.groupBy("dump_date").agg(F.max_by(F.struct(*SUMMARY_SCHEMA.fieldNames()[1:]), "batch_id").alias("s"))
    return newest.select("dump_date", "s.*")
