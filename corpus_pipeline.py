"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables ``labels`` and
``benchmark``, and works on all that the stage before it kept. What a stage returns is
written as Parquet and read again for the next one, so a lost executor costs one stage's
work at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.benchmark_overlap import benchmark_overlap
from rowforge.llm.near_duplicates import near_duplicates
from rowforge.llm.site_boilerplate import drop_boilerplate
from rowforge.llm.source_mix import mix_sources
from rowforge.llm.toxicity import fit_toxicity, score_toxicity
from rowforge.session import work_dir


def _row() -> Column:
    """Tells rows apart by id and text, so that null and repeated ids do no harm."""
    return F.xxhash64("doc_id", "text")


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts of ``docs``, each under its row's key as ``doc_id``."""
    return docs.select(_row().alias("doc_id"), "text", "source")


def _without(docs: DataFrame, rejected: DataFrame, key: Column) -> DataFrame:
    """``docs`` without the rows whose ``key`` is a ``doc_id`` of ``rejected``."""
    return docs.join(rejected.select(F.col("doc_id").alias("_rejected")), key == F.col("_rejected"), "left_anti")


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    index = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, score_toxicity(_by_row(docs), index).where("score >= 0.5"), _row())


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's boilerplate lines out of its documents."""
    cleaned = drop_boilerplate(docs)
    return cleaned.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.
    Rows that share an id stay or go together, and equal ones become one. Rows without
    an id belong to no group."""
    return _without(docs, near_duplicates(docs).where("not kept"), F.col("doc_id")).dropDuplicates(["doc_id", "text"])


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, benchmark_overlap(_by_row(docs), benchmark).where("contaminated"), _row())


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks: a row for each copy,
    numbered by ``copy`` from 1. A column that had this name before is replaced."""
    chosen = mix_sources(_by_row(docs)).where("copies > 0").select(F.col("doc_id").alias("_taken"), F.col("copies").alias("_copies"))
    taken = docs.join(chosen.dropDuplicates(["_taken"]), _row() == F.col("_taken"))
    copies = F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy")
    return taken.select(*(c for c in docs.columns if c != "copy"), copies)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_boilerplate),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
