"""Streaming load of delimited files whose lines arrive over time.

Two streams feed it: lines (file_name, line_no, line) and the producer's
announcements (file_name, line_count), each in any order and perhaps repeated. A file
is complete once it is announced and that many of its lines have arrived.

Each micro-batch stores its lines and, per file, how many there were. These small
counts tell which files may have become complete, so only the lines of those are read
again. They are loaded by the batch loader into their typed and error tables and
recorded as loaded. A replayed batch replaces what it stored before and loads the same
files into the same tables.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowforge.plans.price_files import load_files
from rowforge.session import checkpoint_dir
from rowforge.sources.batches import read_batches, write_batch

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_count", T.LongType()),
])
BATCH_ID = T.StructField("batch_id", T.LongType())
STORED_LINES = T.StructType(LINE_SCHEMA.fields + [BATCH_ID])
ARRIVALS = T.StructType(MANIFEST_SCHEMA.fields + [T.StructField("lines", T.LongType()), BATCH_ID])
SUMMARY_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_types", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
])


def read_lines(spark: SparkSession, landing_dir: str, files_per_batch: int = 4) -> DataFrame:
    """A stream of file lines from Parquet files landing in ``landing_dir``."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def read_manifest(spark: SparkSession, landing_dir: str, files_per_batch: int = 4) -> DataFrame:
    """A stream of announced line counts from Parquet files landing in ``landing_dir``."""
    return spark.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def _complete_lines(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """The lines of every complete file that no earlier batch has loaded."""
    arrivals = read_batches(spark, os.path.join(out_dir, "_arrivals"), ARRIVALS, keep_batch=True)
    loaded = read_batches(spark, os.path.join(out_dir, "_loaded"), T.StructType(SUMMARY_SCHEMA.fields + [BATCH_ID]), keep_batch=True)
    pending = arrivals.join(loaded.where(F.col("batch_id") < batch_id).select("file_name"), "file_name", "left_anti")
    full = pending.groupBy("file_name").agg(F.max("line_count").alias("line_count"), F.sum("lines").alias("lines"))
    full = full.where("line_count is not null and lines > 0 and lines >= line_count").select("file_name", "line_count")
    # Naming the batches as well lets the scan skip the folders of all others.
    where = pending.where("lines > 0").select("file_name", "batch_id").join(full, "file_name")
    lines = read_batches(spark, os.path.join(out_dir, "_lines"), STORED_LINES, keep_batch=True)
    lines = lines.join(where, ["file_name", "batch_id"]).select(*LINE_SCHEMA.fieldNames(), "line_count").distinct().checkpoint()
    # Lines delivered twice were counted twice above.
    short = lines.groupBy("file_name", "line_count").agg(F.count("*").alias("n")).where("n < line_count")
    return lines.drop("line_count").join(short.select("file_name"), "file_name", "left_anti")


def start_file_loads(lines: DataFrame, manifest: DataFrame, out_dir: str, checkpoint: str,
                     load_date: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Load each file of the stream ``lines`` into ``<out_dir>/tables`` once it is
    complete by the stream ``manifest``."""
    load_date = load_date or dt.date.today().isoformat()

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_dir(spark)
        batch = batch.persist()
        new = batch.where("line_no is not null").select(*LINE_SCHEMA.fieldNames()).distinct()
        write_batch(new.sortWithinPartitions("file_name"), os.path.join(out_dir, "_lines"), batch_id)
        counts = batch.groupBy("file_name").agg(F.max("line_count").alias("line_count"), F.countDistinct("line_no").alias("lines"))
        write_batch(counts, os.path.join(out_dir, "_arrivals"), batch_id)
        batch.unpersist()
        complete = _complete_lines(spark, out_dir, batch_id)
        if not complete.isEmpty():
            summary = load_files(complete, out_dir, load_date)
            write_batch(summary.select(*SUMMARY_SCHEMA.fieldNames()), os.path.join(out_dir, "_loaded"), batch_id)

    arriving = lines.unionByName(manifest, allowMissingColumns=True)
    writer = arriving.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def loaded_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-file load summary of every file loaded so far."""
    return read_batches(spark, os.path.join(out_dir, "_loaded"), SUMMARY_SCHEMA)
