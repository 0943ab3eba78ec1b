"""Graph closures over a bipartite membership table (member, group), such as
people and the titles they are credited on.

Both walk the bipartite graph itself - member -> groups -> members - instead of
materializing member-to-member edges, which would grow with the square of each
group's size. Each round is a pair of joins and aggregations; the state is
checkpointed every round so lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.session import checkpoint_dir


def bfs_distances(members: DataFrame, member: str, group: str, source) -> DataFrame:
    """(member, distance) for every member reachable from ``source``; two
    members are adjacent when they share a group. Unreachable members are
    absent; a source that is not a member gives no rows."""
    checkpoint_dir(members.sparkSession)
    m = members.select(F.col(member).alias("m"), F.col(group).alias("g")).distinct().checkpoint(eager=True)
    frontier = m.filter(F.col("m") == F.lit(source)).select("m").distinct().withColumn("d", F.lit(0))
    visited = frontier.checkpoint(eager=True)
    frontier = visited
    seen_groups = m.limit(0).select("g")
    depth = 0
    while True:
        groups = frontier.join(m, "m").select("g").distinct().join(seen_groups, "g", "left_anti").checkpoint(eager=True)
        if groups.isEmpty():
            break
        depth += 1
        nxt = (groups.join(m, "g").select("m").distinct().join(visited.select("m"), "m", "left_anti")
               .withColumn("d", F.lit(depth)).checkpoint(eager=True))
        seen_groups = seen_groups.unionByName(groups).checkpoint(eager=True)
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt
    return visited.select(F.col("m").alias(member), F.col("d").cast("int").alias("distance"))


def shared_group_components(members: DataFrame, member: str, group: str) -> DataFrame:
    """(member, component_id) where component_id is the smallest member connected to it
    through shared groups. Each group links its members to its smallest one, so there are
    no more links than memberships."""
    m = members.select(F.col(member).alias("m"), F.col(group).alias("g")).dropna()
    edges = m.join(m.groupBy("g").agg(F.min("m").alias("lowest")), "g")
    return edge_components(edges, "m", "lowest").toDF(member, "component_id")


def edge_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an undirected edge list, ``component``
    being the smallest node connected with it.

    Large-star and small-star rounds: every node's neighbours are re-linked to the
    smallest of them, which halves distances, so the rounds grow with the logarithm
    of a component's width. Each is an aggregation and a join on the node, both of
    which spread a node with very many neighbours; the edges are checkpointed every
    round. Edges with a null end are ignored."""
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        f"{a} is not null and {b} is not null"
    ).distinct().checkpoint()
    before = None
    while True:
        # Large star: a node's larger neighbours move to the smallest around it.
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        links = both.where("v >= u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        links = links.checkpoint()
        # Small star: a node and its smaller neighbours move to the smallest of these.
        lowest = links.groupBy("u").agg(F.min("v").alias("m"))
        moved = links.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        links = moved.distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
