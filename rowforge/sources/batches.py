"""Rows kept batch by batch: one Parquet folder for each batch id, replaced on replay.

Readers take all batches and choose the row they want of each key, so late, repeated and
replayed batches don't matter."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BY_HAND = -1  # the batch of rows that no stream brought


def write_batch(df: DataFrame, table_dir: str, batch_id: int, *partition_by: str) -> None:
    """Write one micro-batch's rows as folder ``batch_id=<id>`` (overwrite)."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(os.path.join(table_dir, f"batch_id={batch_id}"))


def append_rows(df: DataFrame, table_dir: str) -> None:
    """Add rows outside a stream. A stopped call may leave some of them, so repeating it
    must do no harm."""
    df.write.mode("append").parquet(os.path.join(table_dir, f"batch_id={BY_HAND}"))


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType, keep_batch: bool = False) -> DataFrame:
    """All kept rows (empty with ``schema`` before the first batch); with
    ``keep_batch`` the ``batch_id`` column (which ``schema`` then includes)
    is kept, so readers can skip batches by partition."""
    try:
        rows = spark.read.schema(schema).parquet(table_dir)
        return rows if keep_batch else rows.drop("batch_id")
    except Exception as e:  # a folder that no batch has created yet
        if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
            raise
        return spark.createDataFrame([], schema)
