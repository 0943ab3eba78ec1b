"""Lists held in strings turned into ranked rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.functions import as_col


def split_list(c, sep: str = ",") -> Column:
    """Split a delimited string into all its items (trailing empties kept)."""
    return F.split(as_col(c), "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep)


def ranked_items(df: DataFrame, keys: Sequence[str], list_col, first: int | None,
                 item_col: str = "item", rank_col: str = "rank") -> DataFrame:
    """(keys..., item, 1-based rank) for the first ``first`` items of a list
    (all of them when ``first`` is None). Null lists give no rows."""
    items = split_list(list_col)
    if first is not None:
        items = F.slice(items, 1, first)
    return df.select(*keys, F.posexplode(items).alias("_pos", item_col)).select(
        *keys, item_col, (F.col("_pos") + 1).cast("long").alias(rank_col)
    )
