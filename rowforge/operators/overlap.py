"""Pairs of items that share a number of groups, such as titles sharing people.

Joining items on every shared group squares the largest groups. Two items that share
``least`` groups also share one that is not among the ``least - 1`` largest of either,
so pairs are only sought through the smaller groups of each item and then counted on all
of them. No group is left out: a pair that meets in large groups alone still meets in one
of these that counts as smaller for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowforge.session import checkpoint_dir, stored


def pairs_sharing(links: DataFrame, item: str, group: str, least: int) -> DataFrame:
    """(a, b, shared) for items a < b that share at least ``least`` (1 or more) groups.

    ``links`` has a row for each item in a group; repeats count once and nulls not at
    all. A pair is counted by looking up the groups of its item with fewer groups among
    those of the other, so an item in very many groups costs no more than its partners."""
    checkpoint_dir(links.sparkSession)
    links = links.select(F.col(item).alias("item"), F.col(group).alias("group")).dropna().distinct().checkpoint()
    sought = links
    if least > 1:
        # The order must be the same for all items, hence the group itself after its size.
        sized = links.join(links.groupBy("group").agg(F.count("*").alias("size")), "group")
        largest = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("size"), F.desc("group")))
        sought = links.join(sized.withColumn("n", largest).where(F.col("n") < least), ["item", "group"], "left_anti")
    # Items bring their number of groups along, so that pairs, which are many more, needn't look it up.
    sought = stored(sought.join(links.groupBy("item").agg(F.count("*").alias("degree")), "item"), "sought-links")
    one, other = (sought.select("group", F.struct("degree", "item").alias(side)) for side in ("item", "other"))
    # Each pair is met once, from its item with fewer groups.
    pairs = one.join(other, "group").where("item < other").select(F.col("item.item").alias("item"), F.col("other.item").alias("other")).distinct()
    shared = pairs.join(links, "item").join(links.withColumnRenamed("item", "other"), ["other", "group"])
    counts = shared.groupBy("item", "other").agg(F.count("*").alias("shared")).where(F.col("shared") >= least)
    return counts.select(F.least("item", "other").alias("a"), F.greatest("item", "other").alias("b"), "shared")
