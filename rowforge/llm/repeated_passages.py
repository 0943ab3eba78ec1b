"""Passages that repeat across documents, with a sparse suffix array.

Only suffixes (the text from a word onwards) near minimiser positions are kept: those where
the hash of ``GRAM`` words is the smallest of ``SPACING`` neighbours. The choice depends
on the words alone, so copies of a passage of ``LEAST_WORDS`` words keep the same
minimisers wherever they stand, one of them among the passage's first ``SPACING`` words.

1. Minimisers whose next ``SHARED`` words occur nowhere else are dropped; they are counted
   by hash.
2. Each suffix that begins up to ``SPACING`` words before one of the rest, and has it as its
   first minimiser, is ordered by a 64-bit hash of its first ``LEAST_WORDS`` words. Copies
   become neighbours, whatever stands before or after them and in other documents.
3. A suffix with an equal neighbour repeats. Overlapping ones are joined to passages.

So every run of ``LEAST_WORDS`` words that stands in two places is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowforge.llm.words import grouped, mixed, word_hashes
from rowforge.session import checkpoint_dir, work_dir

LEAST_WORDS = 50
SPACING = 25
GRAM = 4
SHARED = LEAST_WORDS - SPACING + 1

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def first_minimisers(hashes: np.ndarray, spacing: int = SPACING, gram: int = GRAM) -> np.ndarray:
    """For each word, the position whose ``gram``-word hash is the smallest of the
    ``spacing`` that begin there; the last words, which have fewer, are left out."""
    n = len(hashes) - gram + 1
    if n < 1:
        return np.empty(0, np.int64)
    grams = mixed(hashes[:n])
    for i in range(1, gram):
        grams = mixed(grams ^ hashes[i : n + i], i)
    windows = np.lib.stride_tricks.sliding_window_view(grams, min(spacing, n))
    return np.arange(len(windows)) + windows.argmin(axis=1)


def minimisers(hashes: np.ndarray, spacing: int = SPACING, gram: int = GRAM) -> np.ndarray:
    """Positions whose ``gram``-word hash is the smallest of ``spacing`` consecutive ones."""
    chosen = first_minimisers(hashes, spacing, gram)
    return chosen[np.append(True, chosen[1:] != chosen[:-1])] if len(chosen) else chosen


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive words: a polynomial of their hashes."""
    sums = np.append(np.uint64(0), (hashes * np.full(len(hashes), _BASE, np.uint64).cumprod()).cumsum())
    runs = sums[length:] - sums[:-length]
    return mixed(runs * np.full(len(runs), _INVERSE, np.uint64).cumprod())


def _kept_minimisers(least: int):
    """(id, text) frames -> a row for each minimiser: id, its position and a hash of the
    words from there. Texts are taken in small groups, so that memory doesn't follow the batch."""
    spacing = least // 2
    shared = least - spacing + 1

    def kept(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, begin = frame["id"].to_numpy(), 0
            for group in grouped(frame["text"].tolist()):
                hashes, counts = word_hashes(group)
                places, keys = [], []
                for end, count in zip(np.cumsum(counts), counts):
                    own = hashes[end - count : end]
                    at = minimisers(own, spacing)
                    at = at[at + shared <= count]
                    key = mixed(own[at])
                    for i in range(1, shared):
                        key = mixed(key ^ own[at + i], i)
                    places.append(at)
                    keys.append(key.view(np.int64))
                owners = np.repeat(ids[begin : begin + len(group)], [len(at) for at in places])
                yield pd.DataFrame({"id": owners, "at": np.concatenate(places), "key": np.concatenate(keys)})
                begin += len(group)

    return kept


def _suffixes(least: int):
    """(id, text, wanted) frames -> a row for each suffix whose first minimiser is one of
    the ``wanted`` positions: a hash of its first ``least`` words, id and position."""

    def suffixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, wanted, begin = frame["id"].to_numpy(), frame["wanted"].tolist(), 0
            for group in grouped(frame["text"].tolist()):
                hashes, counts = word_hashes(group)
                places, runs = [], []
                for end, count, at in zip(np.cumsum(counts), counts, wanted[begin : begin + len(group)]):
                    own = hashes[end - count : end] if count >= least else hashes[:0]
                    first = first_minimisers(own, least // 2)[: max(count - least + 1, 0)]
                    starts = np.flatnonzero(np.isin(first, at))
                    places.append(starts)
                    runs.append(run_hashes(own, least)[starts].view(np.int64) if len(starts) else starts)
                owners = np.repeat(ids[begin : begin + len(group)], [len(starts) for starts in places])
                yield pd.DataFrame({"run": np.concatenate(runs), "id": owners, "start": np.concatenate(places)})
                begin += len(group)

    return suffixes


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Per document with a repeated passage: ``id_col``, ``passages`` (an array of word
    ranges (start, end), end exclusive, in order), ``n_repeated`` (words in them) and
    ``found_in`` (ids of documents next to it in the suffix order that share a passage;
    the document itself where it repeats its own words).

    Words are parted by ASCII white space and compared in lower case (A-Z). Null and short
    texts have no passages and no row, neither have rows with a null id. Rows that repeat
    an id are compared like other documents and give one row."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).dropna()
    # Stored by column, as ids and positions pack well; a checkpoint keeps whole rows.
    folder = work_dir(docs.sparkSession, "minimisers")
    texts.mapInPandas(_kept_minimisers(least_words), "id long, at int, key long").write.parquet(folder)
    kept = docs.sparkSession.read.parquet(folder)
    repeated = kept.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    wanted = kept.join(repeated, "key").groupBy("id").agg(F.collect_set("at").alias("wanted"))
    suffixes = texts.join(wanted, "id").mapInPandas(_suffixes(least_words), "run long, id long, start int")

    order = Window.partitionBy("run").orderBy("id", "start")
    equal = suffixes.select(
        "id", "start", F.lag("id").over(order).alias("previous"), F.lead("id").over(order).alias("next")
    ).where("previous is not null or next is not null")

    # A passage begins where the suffix before it ends too early to touch it.
    along = Window.partitionBy("id").orderBy("start")
    begins = F.coalesce(F.col("start") > F.lag("start").over(along) + least_words, F.lit(True))
    passage = F.sum(F.col("begins").cast("int")).over(along)
    return (
        equal.withColumn("begins", begins).withColumn("passage", passage)
        .groupBy("id", "passage").agg(
            F.struct(F.min("start").alias("start"), (F.max("start") + least_words).alias("end")).alias("words"),
            F.array_union(F.collect_set("previous"), F.collect_set("next")).alias("others"),
        )
        .groupBy("id").agg(
            F.array_sort(F.collect_list("words")).alias("passages"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("others")))).alias("found_in"),
        )
        .select(
            F.col("id").alias(id_col),
            "passages",
            F.aggregate("passages", F.lit(0), lambda n, p: n + p["end"] - p["start"]).alias("n_repeated"),
            "found_in",
        )
    )


def without_passages(text: str | None, passages: list) -> str | None:
    """The text without the words of ``passages``; the white space around them stays."""
    import re

    if text is None:
        return None
    words = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    out, at = [], 0
    for start, end in passages:
        out.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return "".join(out) + text[at:]
