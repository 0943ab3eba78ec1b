"""Joins, aggregations and set operations shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    fact_col: str,
    dim_name_col: str,
    dim_id_col: str,
    out_col: str | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Left join that swaps a label for its dimension id; no match gives null.

    ``condition`` is an extra predicate on the fact row that must hold for the
    id to be attached; rows failing it stay, with a null id. Spark ships a small
    dimension to every task; for a large one both sides are shuffled on the label. Rows
    without a label, often most of them, are then dealt to all tasks by their other
    values, and adaptive execution splits frequent labels.
    """
    out_col = out_col or dim_id_col
    d = dim.where(F.col(dim_name_col).isNotNull()).select(
        F.concat(F.lit("="), F.col(dim_name_col)).alias("_lk_name"), F.col(dim_id_col).alias("_lk_id"))
    # The sign before a label keeps it apart from what stands in for a missing one.
    missing = F.concat(F.lit("?"), F.xxhash64(*(F.col(c) for c in fact.columns)).cast("string"))
    on = F.coalesce(F.concat(F.lit("="), F.col(fact_col)), missing) == F.col("_lk_name")
    if condition is not None:
        on = on & condition
    return fact.join(d, on, "left").drop("_lk_name").withColumnRenamed("_lk_id", out_col)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def sort_rows(df: DataFrame, order: Sequence, within_partitions: bool = True) -> DataFrame:
    """Order rows before a write. By default each output partition is sorted
    (clustering files for min/max pruning) without a global sort's shuffle."""
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    return df.sortWithinPartitions(*cols) if within_partitions else df.orderBy(*cols)
