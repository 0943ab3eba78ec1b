"""Which movie titles a list of names from elsewhere refers to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.functions.columns import prefixed_id
from rowforge.plans.akas import build_akas_clean
from rowforge.plans.analytics import match_key
from rowforge.plans.catalogue import book_details
from rowforge.sources.dumps import staged

HOW = ("primary", "original", "alternative")  # the first that applies is reported


def build_title_matches(names: DataFrame, basics: DataFrame, other_titles: DataFrame) -> DataFrame:
    """(name, title_id, matched_by) for each distinct ``name`` and every title whose main,
    original or alternative title (``other_titles``: title_id, title) is the same but for case,
    white space and Unicode form. Names without a match stay, with nulls.

    Equal texts get their key once. Only titles whose key some name has go on to be grouped."""
    wanted = names.select("name").dropna().distinct().withColumn("key", match_key("name")).checkpoint()
    title_id = prefixed_id("tconst").alias("title_id")
    own = [basics.select(title_id, F.col(c).alias("title"), F.lit(i).alias("how")) for i, c in enumerate(("primaryTitle", "originalTitle"))]
    texts = own[0].unionByName(own[1]).unionByName(other_titles.select("title_id", "title", F.lit(2).alias("how"))).dropna()
    best = texts.groupBy("title_id", "title").agg(F.min("how").alias("how")).withColumn("key", match_key("title"))
    keys = wanted.select("key").where("key <> ''").distinct()
    found = best.join(keys, "key", "left_semi").groupBy("key", "title_id").agg(F.min("how").alias("how"))
    found = found.join(basics.select(title_id), "title_id", "left_semi")
    return wanted.join(found, "key", "left").select(
        "name", "title_id", F.get(F.array(*map(F.lit, HOW)), F.col("how")).alias("matched_by"))


def match_names_to_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie titles that the shops' books share their name with."""
    clean = build_akas_clean(staged(spark, data_dir, "title_akas"))
    books = book_details(spark, data_dir).select(F.col("title").alias("name"))
    return build_title_matches(books, staged(spark, data_dir, "title_basics"), clean)
