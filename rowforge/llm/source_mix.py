"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words; every document of it should then be taken
``target / source size`` times, a fraction such as 0.7 or 1.3. Whole copies are taken
as they are. The fractions left are rounded in pairs: mass moves at random from one
document to the other, weighted by their sizes, until one of the two is 0 or 1. This
keeps each document's expected copies and each source's number of words. Groups of
about ``GROUP`` documents are rounded side by side and leave one open document each;
these form the groups of the next level, and so on up to one document per source. With
nothing left to balance it, that one goes to the nearer whole number.

All random choices are hashes of document ids, so a rerun gives the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.operators.keys import number_rows
from rowforge.session import checkpoint_dir

GROUP = 100
WEIGHTS = (5, 2, 1)

_OPEN = "struct<id:bigint,size:bigint,source_size:bigint,target:double,whole:int,p:double>"
_SETTLED = "array<struct<id:bigint,size:bigint,source_size:bigint,target:double,copies:int>>"


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple = WEIGHTS) -> DataFrame:
    """(source, source_size, documents, target) for the (source, size) rows of all documents.

    Sources in ascending byte order, null last, get ``weights`` in turn and share
    ``share`` times all words by them. A target stops at ``most`` times its source's
    size; the excess is shared again by the others until none is above."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    ranked = number_rows(sources, [F.col("source").asc_nulls_last()], "rank").select(
        "source",
        "source_size",
        "documents",
        F.array(*map(F.lit, weights))[F.pmod(F.col("rank") - 1, F.lit(len(weights)))].alias("w"),
        (F.col("source_size") * most).alias("limit"),
    ).checkpoint()
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1.0
    while level != before:
        full = F.col("w") * level >= F.col("limit")
        taken, weight = ranked.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("w")))).first()
        level, before = max(level, (total - (taken or 0)) / weight) if weight else level, level
    return ranked.select(
        "source", "source_size", "documents", F.least(F.col("w") * F.lit(level), F.col("limit")).alias("target")
    )


def _chance(*values: Column) -> Column:
    """A number from 0 to below 1 that depends on the values alone."""
    return F.xxhash64(*values).bitwiseAND(F.lit(2**53 - 1)) / F.lit(float(2**53))


def _settled(item: Column, extra: Column) -> Column:
    return F.struct(
        item["id"], item["size"], item["source_size"], item["target"], (item["whole"] + extra.cast("int")).alias("copies")
    )


def _with_p(item: Column, p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
    return F.struct(item["id"], item["size"], item["source_size"], item["target"], item["whole"], p.alias("p")).cast(_OPEN)


def _pair(state: Column, new: Column) -> Column:
    """Let the open document of ``state`` meet a new one: one of them is settled."""
    old = state["open"]
    ratio = F.greatest(new["size"], F.lit(1)) / F.greatest(old["size"], F.lit(1))
    up = F.least(1 - old["p"], new["p"] * ratio)  # what the old one can gain from the new
    down = F.least(old["p"], (1 - new["p"]) * ratio)
    rises = _chance(old["id"], new["id"]) * (up + down) < down
    old_ends = F.when(rises, 1 - old["p"] <= new["p"] * ratio).otherwise(old["p"] <= (1 - new["p"]) * ratio)
    move = F.when(rises, up).otherwise(-down)
    met = F.struct(
        F.when(old_ends, _with_p(new, new["p"] - move / ratio)).otherwise(_with_p(old, old["p"] + move)).alias("open"),
        F.concat(
            state["settled"], F.array(F.when(old_ends, _settled(old, rises)).otherwise(_settled(new, ~rises)))
        ).cast(_SETTLED).alias("settled"),
    )
    return F.when(old.isNull(), F.struct(new.cast(_OPEN).alias("open"), state["settled"].alias("settled"))).otherwise(met)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    share: float = 1.5,
    most: float = 2.0,
    weights: tuple = WEIGHTS,
) -> DataFrame:
    """Per document: ``id_col``, ``size`` (words between ASCII white space), ``source_size``,
    ``target`` (words wanted from its source), ``copies`` (times it is taken) and ``taken``
    (words taken). No document is taken more often than ``most``, rounded up.

    Null and empty texts have size 0; a null source is a source of its own, the last.
    Each row is rounded by itself, also if it repeats an id."""
    checkpoint_dir(docs.sparkSession)
    sizes = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    targets = source_targets(sizes.select("source", "size"), share, most, weights).checkpoint()
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = (
        sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", F.floor(copies).cast("int"))
        .withColumn("p", copies - F.col("whole"))
        .withColumn("groups", F.ceil(F.col("documents") / GROUP))
    )
    item = F.struct("id", "size", "source_size", "target", "whole", "p").cast(_OPEN)
    rows = wanted.select("source", "groups", item.alias("item"))
    decided = []
    levels = math.ceil(math.log(max(targets.agg(F.max("documents")).first()[0] or 1, GROUP), GROUP) - 1e-9)
    for level in range(levels + 1):
        group = F.pmod(F.xxhash64("item.id", "item.size", F.lit(level)), F.col("groups"))
        # Large documents first, so that a small one is left open.
        ordered = F.array_sort(F.collect_list(F.struct((-F.col("item.size")).alias("first"), _chance("item.id").alias("then"), "item")))
        start = F.struct(F.lit(None).cast(_OPEN).alias("open"), F.array().cast(_SETTLED).alias("settled"))
        met = (
            rows.groupBy("source", "groups", group.alias("group"))
            .agg(ordered.alias("items"))
            .select("source", "groups", F.aggregate("items", start, lambda s, x: _pair(s, x["item"])).alias("state"))
            .select("source", F.ceil(F.col("groups") / GROUP).alias("groups"), "state.*")
            .checkpoint()
        )
        decided.append(met.select(F.explode("settled").alias("d")))
        rows = met.select("source", "groups", F.col("open").alias("item"))
    last = _settled(F.col("item"), F.col("item.p") >= 0.5)
    decided.append(rows.select(last.alias("d")))
    out = decided[0]
    for more in decided[1:]:
        out = out.union(more)
    return out.select("d.*").select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )
