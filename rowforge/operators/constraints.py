"""Constraint reports: primary keys, NOT NULL, value checks and orphan foreign
keys. Each returns the violating key values with how many rows carry them, so a
clean table gives an empty report. All are aggregations or anti joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ("table_name", "rule", "key_text", "rows")


def key_text(cols: Sequence[str]) -> Column:
    """Key values joined by ``,``, a null written as the empty string."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def check_primary_key(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Keys carried by two or more rows, or with a null part."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    return counted.filter((F.col("rows") > 1) | any_null).select(
        F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
        key_text(key).alias("key_text"), "rows",
    )


def check_rule(df: DataFrame, table: str, key: Sequence[str], broken: Column, rule: str) -> DataFrame:
    """Rows where ``broken`` holds, grouped by key."""
    return (
        df.filter(broken)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                key_text(key).alias("key_text"), "rows")
    )


def check_not_null(df: DataFrame, table: str, key: Sequence[str], col: str) -> DataFrame:
    return check_rule(df, table, key, F.col(col).isNull(), "not_null")


def check_in_01(df: DataFrame, table: str, key: Sequence[str], col: str) -> DataFrame:
    """A CHECK of ``col IN (0, 1)``; null passes, as in SQL."""
    return check_rule(df, table, key, F.col(col).isNotNull() & ~F.col(col).isin(0, 1), "check")


def check_foreign_key(child: DataFrame, child_table: str, child_col: str,
                      parent: DataFrame, parent_table: str, parent_key: str) -> DataFrame:
    """Distinct non-null child values without a parent row, with row counts.

    The child is pre-aggregated per value before the anti join, so a value held
    by many rows crosses the shuffle once per task."""
    values = (
        child.filter(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("_v"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(parent_key).alias("_v"))
    return values.join(parents, "_v", "left_anti").select(
        F.lit(child_table).alias("child_table"), F.lit(child_col).alias("child_column"),
        F.lit(parent_table).alias("parent_table"), F.col("_v").cast("long").alias("orphan_id"),
        "child_rows",
    )
