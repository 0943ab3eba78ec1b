"""Gap-free surrogate keys.

``number_rows`` assigns 1..n in a total order without moving every row to one
task (which an unpartitioned ``row_number()`` window would do):

1. range-partition on the order and sort within partitions;
2. checkpoint, which fixes the sampled range bounds, so every later read sees
   the same partitions;
3. tag each row with its partition and its position in it
   (``monotonically_increasing_id`` minus the partition's base);
4. count rows per partition - one small row per partition, the only numbers
   that reach the driver - prefix-sum them and broadcast them back as offsets.

The offsets table has at most one row per partition, so its broadcast is bounded
by the partition count, not by the data.

Dimensions (distinct labels) are numbered the same way and stored, so that Spark
knows their size in bytes when facts look their ids up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowforge.session import checkpoint_dir, stored


def _sort_cols(order: Sequence) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def number_rows(df: DataFrame, order: Sequence, id_col: str, distinct: bool = False) -> DataFrame:
    """Add ``id_col`` = 1..n following ``order`` (names or sort Columns).

    The order should be total (unique); ties get distinct ids in an unspecified
    but fixed order. The id column comes first in the output. With
    ``distinct`` repeated rows are dropped first; when the order covers every
    column, the range partitioning already brings copies together, so this
    costs no shuffle of its own.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = _sort_cols(order)
    ranged = df.repartitionByRange(*cols)
    if distinct:
        ranged = ranged.distinct()
    ranged = ranged.sortWithinPartitions(*cols).checkpoint(eager=True)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    # One small row per non-empty partition; only these counts reach the driver.
    sizes = sorted(
        (r["_part"], r["_n"])
        for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, total = [], 0
    for part, n in sizes:
        offsets.append((part, total))
        total += n
    offsets_df = spark.createDataFrame(offsets, "_part int, _offset long")
    out = tagged.join(F.broadcast(offsets_df), "_part")
    return out.select((F.col("_offset") + F.col("_pos") + 1).cast("long").alias(id_col), *df.columns)


def number_rows_within(df: DataFrame, groups: Sequence[str], order: Sequence, id_col: str) -> DataFrame:
    """Add ``id_col`` = 1..n within each group, following ``order``.

    Same plan as ``number_rows`` with the groups leading the range order, so a
    group may span several partitions and one huge group never lands in one
    task. Per (partition, group) the first position and row count are taken;
    a window over that small table (one row per group and partition it spans)
    gives each piece its offset within the group, joined back by key."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = [F.col(g).asc_nulls_first() for g in groups] + _sort_cols(order)
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    pieces = tagged.groupBy("_part", *groups).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    side = stored(pieces.select(
        "_part", *groups,
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_base"),
    ), "offsets")
    keys = ["_part", *groups]
    out = tagged.join(side, [tagged[k].eqNullSafe(side[k]) for k in keys]).select(
        (F.col("_base") + F.col("_pos") + 1).cast("long").alias(id_col),
        *[tagged[c] for c in df.columns],
    )
    return out


def dimension_by_name(values: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Distinct non-null values numbered 1..n in ascending byte order.

    Returns (id_col, name_col)."""
    names = values.select(name_col).filter(F.col(name_col).isNotNull()).distinct()
    return stored(number_rows(names, [F.col(name_col).asc()], id_col), id_col)


def dimension_by_frequency(
    values: DataFrame, name_col: str, id_col: str, count_col: str | None = None
) -> DataFrame:
    """Distinct non-null values numbered by how many rows carry them (most first),
    ties by name in ascending byte order. Rows are counted as given, so callers
    decide whether repeats count. Returns (id_col, name_col)."""
    counts = (
        values.filter(F.col(name_col).isNotNull())
        .groupBy(name_col)
        .agg(F.count(F.lit(1)).alias("_count"))
    )
    numbered = number_rows(counts, [F.col("_count").desc(), F.col(name_col).asc()], id_col)
    keep = [id_col, name_col] + ([F.col("_count").alias(count_col)] if count_col else [])
    return stored(numbered.select(*keep), id_col)
