"""Benchmark decontamination by Wu-Manber search for windows of words.

Every run of ``WINDOW`` consecutive words of a benchmark item is a pattern; an item
of fewer words is one pattern. Documents are read with a shift table over blocks of
``BLOCK`` words: a block that stands in no pattern lets the search skip ahead, one
that ends a pattern selects the few patterns with that suffix and the same first
block, and a direct comparison of the words confirms an occurrence.

The items are dealt into blocks of at most about ``ITEM_BYTES`` of text, each
broadcast to a scan of its own, so a worker's memory doesn't depend on the number
of items; what the scans found is then put together per document.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.llm.words import plain_words

WINDOW = 10
BLOCK = 3
ITEM_BYTES = 16 << 20


class WindowSearch:
    """Finds all windows of some items in a list of words."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int = WINDOW):
        self.names, self.words = [], []
        by_length: dict[int, list[int]] = defaultdict(list)
        for name, text in items:
            if words := plain_words(text):
                by_length[min(window, len(words))].append(len(self.words))
                self.names.append(name)
                self.words.append(words)
        self.tables = [self._table(length, numbers) for length, numbers in sorted(by_length.items())]

    def _table(self, length: int, numbers: list[int]) -> tuple:
        """Shifts by block, and the patterns by last and first block, for one length."""
        block = min(BLOCK, length)
        shifts: dict[tuple, int] = {}
        patterns: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
        for number in numbers:
            words = self.words[number]
            for end in range(block, len(words) + 1):
                key = tuple(words[end - block : end])
                shifts[key] = min(shifts.get(key, length), max(length - end, 0))
            for start in range(len(words) - length + 1):
                last = tuple(words[start + length - block : start + length])
                patterns[last, tuple(words[start : start + block])].append((number, start))
        return length, block, shifts, patterns

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """(start, end, item name) of every occurrence of a window."""
        for length, block, shifts, patterns in self.tables:
            skip, end = length - block + 1, length
            while end <= len(words):
                last = tuple(words[end - block : end])
                shift = shifts.get(last, skip)
                if shift:
                    end += shift
                    continue
                start = end - length
                for number, at in patterns.get((last, tuple(words[start : start + block])), ()):
                    if self.words[number][at : at + length] == words[start:end]:
                        yield start, end, self.names[number]
                end += 1


def _scan(texts: DataFrame, items: list[tuple[str, bytes]], window: int) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf("n_words long, hits array<array<int>>, items array<string>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        search = WindowSearch(shared.value, window)
        for batch in batches:
            rows = []
            for text in batch:
                words = plain_words(text)
                hits, names = [], set()
                for start, end, name in sorted(search.occurrences(words)):
                    names.add(name)
                    if hits and start <= hits[-1][1]:
                        hits[-1][1] = max(end, hits[-1][1])
                    else:
                        hits.append([start, end])
                rows.append((len(words), hits, sorted(names)))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return texts.select("id", "version", scan("text").alias("s")).select("id", "version", "s.*")


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Per document: ``id_col``, ``n_words``, ``n_hit`` (words inside any occurrence of
    a benchmark window), ``items`` (ids of the items with occurring windows, as sorted
    strings) and ``contaminated`` (``n_hit`` > 0).

    Null and empty texts have no words; items without words or without an id take no
    part. Equal rows of ``docs`` give one row, as do items that repeat an id. Without
    items nothing is contaminated."""
    texts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).cast("binary").alias("text")
    )
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text")
    ).dropna()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(size / ITEM_BYTES) or 1
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    scans = [
        _scan(texts, [(r["item"], bytes(r["text"])) for r in dealt.where(F.col("block") == i).collect()], window)
        for i in range(blocks)
    ]
    found = reduce(DataFrame.union, scans).groupBy("id", "version").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    # Hits are sorted by start: each adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, hit: F.struct(
            F.greatest(s["end"], hit[1]).alias("end"),
            (s["n"] + F.greatest(hit[1] - F.greatest(s["end"], hit[0]), F.lit(0))).alias("n"),
        ),
        lambda s: s["n"].cast("long"),
    )
    return found.select(F.col("id").alias(id_col), "n_words", covered.alias("n_hit"), "items").withColumn(
        "contaminated", F.col("n_hit") > 0
    )
