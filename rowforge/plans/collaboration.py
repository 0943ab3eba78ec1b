"""Collaboration analytics over credits: frequent collaborator pairs, degrees
of separation, connected groups of people and how central each person is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.functions.columns import prefixed_id
from rowforge.operators.graph import bfs_distances, shared_group_components
from rowforge.operators.influence import shared_group_influence
from rowforge.operators.overlap import pairs_sharing
from rowforge.plans import credits
from rowforge.sources.dumps import STAGED_SQL, staged


def person_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (person_id, title_id) of the credits."""
    p = staged(spark, data_dir, "title_principals")
    return p.select(prefixed_id("nconst").alias("person_id"), prefixed_id("tconst").alias("title_id")).dropna().distinct()


def frequent_collaborator_pairs(spark: SparkSession, data_dir: str, min_shared: int = 3) -> DataFrame:
    """Pairs of people credited together on at least ``min_shared`` titles."""
    pairs = pairs_sharing(person_titles(spark, data_dir), "person_id", "title_id", min_shared)
    return pairs.toDF("person_a", "person_b", "shared_titles")


def collaboration_distance(spark: SparkSession, data_dir: str, source: int = 7) -> DataFrame:
    """Every person's shortest collaboration distance from ``source``."""
    return bfs_distances(person_titles(spark, data_dir), "person_id", "title_id", source)


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of people, labelled by their smallest person id."""
    comp = shared_group_components(person_titles(spark, data_dir), "person_id", "title_id")
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select("person_id", "component_id", "component_size")


def people_influence(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """How central each person is in the network of shared titles; 1 is the mean."""
    return shared_group_influence(person_titles(spark, data_dir), "person_id", "title_id", damping)


# --- reference SQL (DuckDB over the raw tables) ------------------------------------


_PT = (
    "WITH " + STAGED_SQL["title_principals"] + ", " + credits.CATEGORY_DIM_CTE + ", " + credits.JOB_DIM_CTE
    + ", " + credits.CREDIT_CTE + ", pt AS (SELECT DISTINCT person_id, title_id FROM credit)"
)

FREQUENT_COLLABORATOR_PAIRS_SQL = _PT + (
    " SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS shared_titles FROM pt a "
    "JOIN pt b ON a.title_id = b.title_id AND a.person_id < b.person_id GROUP BY 1, 2 HAVING count(*) >= 3"
)
