"""Streaming extraction of book details from pages as they are fetched.

Each micro-batch reads its pages once (the same per-page reader as the batch
jobs) and keeps a row per URL: the time of its latest fetch and
either the detail fields or a marker that the page is gone (null html) or is not
a detail page. The marker keeps an older fetch that arrives late from coming back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowforge.plans.catalogue import DETAIL_COLUMNS, page_facts
from rowforge.sources.batches import read_batches, write_batch

PAGE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])
FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("is_detail", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("upc", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("inventory", T.StringType()),
    T.StructField("description", T.StringType()),
])


def read_pages(spark: SparkSession, landing_dir: str, files_per_batch: int = 4) -> DataFrame:
    """A stream of fetched pages from Parquet files landing in ``landing_dir``."""
    return spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """The newest fetch of each URL."""
    row = F.struct(*FETCH_SCHEMA.fieldNames()[1:])
    return fetches.groupBy("url").agg(F.max_by(row, F.struct("fetched_at", "is_detail")).alias("r")).select("url", "r.*")


def start_page_extraction(pages: DataFrame, table_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the stored book details up to date with every fetched page."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        fetches = batch.select(*PAGE_SCHEMA.fieldNames()).distinct()
        latest = fetches.groupBy("url").agg(F.max_by(F.struct("html", "fetched_at"), "fetched_at").alias("f"))
        latest = latest.select("url", "f.html", "f.fetched_at")
        gone = latest.filter(F.col("html").isNull()).select(
            "url", "fetched_at", F.lit(False).alias("is_detail"))
        facts = page_facts(latest.filter(F.col("html").isNotNull()).select("url", "html")).join(
            latest.select("url", "fetched_at"), "url")
        parsed = facts.select(
            "url", "fetched_at", "is_detail", "title", "image_url", "rating", "upc", "price",
            F.regexp_substr(F.col("availability"), F.lit("[0-9]+")).alias("inventory"), "description",
        )
        out = parsed.unionByName(gone, allowMissingColumns=True).select(*FETCH_SCHEMA.fieldNames())
        write_batch(out, table_dir, batch_id)

    writer = pages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_details(spark: SparkSession, table_dir: str) -> DataFrame:
    """Book details of each URL whose latest fetch is a detail page."""
    return latest_fetches(read_batches(spark, table_dir, FETCH_SCHEMA)).filter("is_detail").select(*DETAIL_COLUMNS)
