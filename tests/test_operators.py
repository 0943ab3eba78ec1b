"""Operators on small made-up tables, also where no side of a join is shipped whole."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowforge.operators import keys, relational


def test_number_rows_is_gap_free_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("g"))
    out = keys.number_rows(df.repartition(7), [F.col("v").asc()], "n").collect()
    assert sorted(r.n for r in out) == list(range(1, 5001))
    assert all(r.n == r.v + 1 for r in out)
    within = keys.number_rows_within(df.repartition(5), ["g"], [F.col("v").asc()], "n").collect()
    by_group = {}
    for r in within:
        by_group.setdefault(r.g, []).append((r.v, r.n))
    for rows in by_group.values():
        rows.sort()
        assert [n for _, n in rows] == list(range(1, len(rows) + 1))


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lookup_keeps_unlabelled_rows(spark, without_broadcasts):
    fact = spark.createDataFrame([(1, "a"), (2, None), (3, "zz"), (4, "b")], "k long, label string")
    dim = keys.dimension_by_name(spark.createDataFrame([("b",), ("a",), (None,)], "name string"), "name", "id")
    out = {r.k: r.id for r in relational.lookup_key(fact, dim, "label", "name", "id").collect()}
    assert out == {1: 1, 2: None, 3: None, 4: 2}


def test_dimension_by_frequency_breaks_ties_by_name(spark):
    # Frequency tie: b twice, a twice, c three times -> c, a, b.
    values = spark.createDataFrame([(v,) for v in "bbaaccc"], "name string")
    out = {r.name: r.id for r in keys.dimension_by_frequency(values, "name", "id").collect()}
    assert out == {"c": 1, "a": 2, "b": 3}


def test_rows_without_a_label_spread_over_tasks(spark, without_broadcasts):
    fact = spark.range(20_000).select("id", F.when(F.col("id") % 10 == 0, F.concat(F.lit("?"), F.col("id") % 50)).alias("label"))
    dim = spark.range(50).select(F.concat(F.lit("?"), F.col("id")).alias("name"), F.col("id").alias("key")).union(
        spark.createDataFrame([(None, -1)], "name string, key long"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = relational.lookup_key(fact, dim, "label", "name", "key").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(found) == 20_000 and all(r.key == (None if r.label is None else r.id % 50) for r in found)
    tasks = Counter(r.task for r in found if r.label is None)
    assert max(tasks.values()) < 2 * 18_000 / len(tasks) and len(tasks) > 1
