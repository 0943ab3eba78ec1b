"""How central each member of a network of shared groups is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.session import work_dir


def shared_group_influence(members: DataFrame, member: str, group: str, damping: float = 0.85, error: float = 0.0005) -> DataFrame:
    """(member, influence): the long-run share of steps that a walker spends on a member, times
    the number of members, within the relative ``error``.

    With probability ``damping`` the walker picks one of the member's groups and then one of
    that group's members, all equally likely and the same one included; else it jumps to any
    member. Repeats count once, rows with nulls not at all.

    The shares x solve x = 1 - damping + damping * step(x). Weighted by one over a member's groups,
    that system is symmetric and positive, so conjugate gradients solve it in few rounds. A round
    sends one number along each membership to its group and one back, never pairs of members:
    memberships are stored once by member and once by group, and only the numbers are shuffled.
    Members who share no group have exactly 1 and take no part.

    As step(groups) = groups, a remainder within c * (1 - damping) * (1 + t * groups) everywhere
    means an error within c * (x + t * groups), whatever t; this bound ends the rounds."""
    spark = members.sparkSession
    path = work_dir(spark, "memberships")
    members.select(F.col(member).alias("m"), F.col(group).alias("g")).dropna().write.parquet(path)
    # Without adaptive execution, checkpoints keep their partitioning, so joins on it shuffle nothing.
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    fixed = spark.newSession()
    fixed.conf.set("spark.sql.adaptive.enabled", "false")
    fixed.conf.set("spark.sql.shuffle.partitions", parts)
    links = fixed.read.parquet(path).repartition(int(parts), "g").distinct()
    links = links.sortWithinPartitions("g").checkpoint()
    by_group = links.join(links.groupBy("g").agg(F.count("*").alias("size")), "g")
    by_member = by_group.repartition(int(parts), "m").sortWithinPartitions("m").checkpoint()
    people = by_member.groupBy("m").agg(F.count("*").alias("groups"), F.count_if(F.col("size") == 1).alias("alone")).checkpoint()
    by_member = by_member.where("size > 1").select("m", "g", "size")

    def stepped(state: DataFrame, column: str) -> DataFrame:
        """``state`` with ``s``: the share that reaches each member in one step."""
        # Single precision allows an ``error`` down to about 1e-6 and takes less room in a shuffle.
        sent = state.select("m", (F.col(column) / F.col("groups")).cast("float").alias("_x"))
        through = by_member.join(sent, "m").select("g", (F.col("_x") / F.col("size")).cast("float").alias("_x"))
        through = through.groupBy("g").agg(F.sum("_x").cast("float").alias("_x"))
        arrived = links.join(through, "g").groupBy("m").agg(F.sum("_x").alias("_x"))
        return state.join(arrived, "m").withColumn("s", F.col("_x") + F.col(column) * F.col("alone") / F.col("groups")).drop("_x")

    def product(a: str, b: str) -> F.Column:
        return F.sum(F.col(a) * F.col(b) / F.col("groups"))

    start = people.where("alone < groups").withColumn("x", F.lit(1.0))
    state = stepped(start, "x").withColumn("rest", damping * (F.col("s") - 1)).drop("s").withColumn("move", F.col("rest")).checkpoint()
    before, t = None, 0.0
    while True:
        bound = (1 - damping) * (1 + t * F.col("groups"))
        square, worst, lowest = state.agg(product("rest", "rest"), F.max(F.abs("rest") / bound), F.min(F.col("x") / F.col("groups"))).first()
        if not square or lowest > 0 and worst * (1 + t / lowest) <= error * (1 - worst):
            break
        t = max(lowest, 0.0)
        turn = square / before if before else 0.0
        before = square
        state = state.withColumn("move", F.col("rest") + turn * F.col("move"))
        state = stepped(state, "move").withColumn("pull", F.col("move") - damping * F.col("s")).drop("s").checkpoint()
        length = square / state.agg(product("move", "pull")).first()[0]
        state = state.select(
            "m", "groups", "alone", (F.col("x") + length * F.col("move")).alias("x"),
            (F.col("rest") - length * F.col("pull")).alias("rest"), "move")
    shares = people.select("m").join(state.select("m", "x"), "m", "left").select(
        F.col("m").alias(member), F.coalesce("x", F.lit(1.0)).alias("influence"))
    path = work_dir(spark, "influence")
    shares.write.parquet(path)
    return spark.read.schema(shares.schema).parquet(path)
