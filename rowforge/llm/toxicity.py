"""Toxicity by the nearest labelled examples.

A text's terms are its words and word beginnings, weighted by TF-IDF. Of these, vectors keep
the terms that stand in toxic and clean examples unequally often, as a chi-squared test
finds: the others tell what a text is about, not how it speaks. The ``NEIGHBOURS``
examples of largest cosine vote, weighted by closeness and by how many labelled texts each
stands for, and ``DOUBT`` votes of the average text join them, so that the score is an
estimate of the probability of the label.

The examples lie in blocks of similar ones. For each term the index holds its largest weight
in every block, which bounds the cosines there. Blocks are read by falling bound, until none
of the rest can hold one of the nearest; the result is that of comparing all examples.

At most ``EXAMPLES`` texts of each label are indexed, chosen by a hash of their ids.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.session import stored

EXAMPLES = 2000
UNEQUAL = 30  # chi-squared that among a million terms none reaches by chance
PREFIXES = (3, 4, 5, 6, 7)
NEIGHBOURS = 25
DOUBT = 5.0
BLOCK = 32  # examples
KNOWN_WORDS = 300_000  # words whose terms a worker remembers

_WORD = re.compile(r"\w+")


def word_terms(word: str) -> list[str]:
    """The word itself and its beginnings, marked with a star."""
    return [word] + [word[:n] + "*" for n in PREFIXES if len(word) >= n]


class TextVectors:
    """Turns texts into TF-IDF vectors of length 1 over chosen terms."""

    def __init__(self, terms: list[str], idf: np.ndarray):
        self.terms, self.idf = {t: i for i, t in enumerate(terms)}, idf
        self.known: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's terms, in order, and their weights."""
        found = Counter()
        for word, n in Counter(_WORD.findall(text.lower())).items():
            own = self.known.get(word)
            if own is None:
                if len(self.known) >= KNOWN_WORDS:
                    self.known.clear()
                own = self.known[word] = tuple(self.terms[t] for t in word_terms(word) if t in self.terms)
            for term in own:
                found[term] += n
        terms = np.array(sorted(found), np.int64)
        weights = (1 + np.log([found[t] for t in terms.tolist()])) * self.idf[terms]
        return terms, weights / (np.linalg.norm(weights) or 1.0)


class BlockMaxIndex:
    """An inverted index of vectors given as (terms, weights)."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        # Vectors with the same heaviest term lie together, which keeps the bounds of most blocks low.
        self.order = np.array(sorted(range(len(vectors)), key=lambda i: (vectors[i][0][vectors[i][1].argmax()], i)), np.int64)
        terms = np.concatenate([np.empty(0, np.int64), *(vectors[i][0] for i in self.order)])
        self.places = np.repeat(np.arange(len(vectors)), [len(vectors[i][0]) for i in self.order])
        self.weights = np.concatenate([np.empty(0), *(vectors[i][1] for i in self.order)])
        by_term = np.argsort(terms, kind="stable")
        self.places, self.weights = self.places[by_term], self.weights[by_term]
        n_blocks = -(-len(vectors) // BLOCK)
        block = terms[by_term] * n_blocks + self.places // BLOCK
        self.begins = np.searchsorted(block, np.arange(n_terms * n_blocks + 1))
        self.largest = np.zeros(n_terms * n_blocks)
        np.maximum.at(self.largest, block, self.weights)
        self.largest = self.largest.reshape(n_terms, n_blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the k vectors nearest to (terms, weights), of those that
        share a term with it; ties to the smaller number."""
        bounds = weights @ self.largest[terms]
        n_blocks = len(bounds)
        numbers, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(numbers) == k and bounds[block] < cosines[-1] - 1e-9:
                break
            own = np.zeros(BLOCK)
            for term, weight in zip(terms.tolist(), weights.tolist()):
                at = slice(self.begins[term * n_blocks + block], self.begins[term * n_blocks + block + 1])
                own[self.places[at] - block * BLOCK] += weight * self.weights[at]
            found = np.flatnonzero(own)
            numbers = np.append(numbers, self.order[found + block * BLOCK])
            cosines = np.append(cosines, own[found].round(12))
            best = np.lexsort((numbers, -cosines))[:k]
            numbers, cosines = numbers[best], cosines[best]
        return numbers, cosines


class ToxicityIndex:
    """Labelled examples, as (id, label, terms, weights) in the order of ids."""

    def __init__(self, vectors: TextVectors, examples: list[tuple], stands_for: dict[int, float], rate: float):
        self.vector, self.rate = vectors, rate
        own = [(np.array(terms, np.int64), np.array(weights)) for _, _, terms, weights in examples]
        told = [i for i, (terms, _) in enumerate(own) if len(terms)]
        self.ids = np.array([examples[i][0] for i in told], np.int64)
        self.labels = np.array([examples[i][1] for i in told], np.int64)
        self.stands_for = np.array([stands_for[label] for label in self.labels.tolist()])
        self.index = BlockMaxIndex([own[i] for i in told], len(vectors.terms))
        # Texts without any of the terms are nearest to the examples that have none either.
        silent = Counter(label for (_, label, *_), (terms, _) in zip(examples, own) if not len(terms))
        total = sum(n * stands_for[label] for label, n in silent.items())
        self.silent = silent[1] * stands_for[1] / total if silent[1] else (0.0 if total else rate)
        self.scored: dict[bytes, tuple[float, list[int]]] = {}

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """The probability of the toxic label, and the nearest examples' ids."""
        if not text or not _WORD.search(text):
            return self.rate, []
        terms, weights = self.vector(text)
        if not len(terms):
            return self.silent, []
        key = terms.tobytes() + weights.tobytes()
        if key not in self.scored:
            if len(self.scored) >= KNOWN_WORDS:
                self.scored.clear()
            numbers, cosines = self.index.nearest(terms, weights, NEIGHBOURS)
            votes = self.stands_for[numbers] / (0.05 + np.sqrt(np.maximum(0, 2 - 2 * cosines)))
            score = (votes @ self.labels[numbers] + DOUBT * self.rate) / (votes.sum() + DOUBT)
            self.scored[key] = float(score), self.ids[numbers[:5]].tolist()
        return self.scored[key]


def _count_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        seen = {0: Counter(), 1: Counter()}
        for text, label in zip(frame["text"], frame["label"]):
            seen[label].update({t for w in set(_WORD.findall(text.lower())) for t in word_terms(w)})
        terms = list(seen[0] | seen[1])
        yield pd.DataFrame({"term": pd.Series(terms, dtype=object), "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]})


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", examples: int = EXAMPLES
) -> ToxicityIndex:
    """Index labelled texts. ``labels`` has ``id_col`` and a 0/1 ``label_col``; rows with
    another label or a null id are left out, and so are null texts. Repeated rows count
    once; an id with both labels counts as toxic."""
    given = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)"
    ).groupBy("id").agg(F.max("label").alias("label"))
    totals = {r["label"]: r["count"] for r in given.groupBy("label").count().collect()}
    rate = totals.get(1, 0) / max(sum(totals.values()), 1)
    chosen = [given.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(examples) for label in (0, 1)]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna()
    # At most 2 x examples ids, so every task can hold them.
    texts = stored(texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").dropDuplicates(["id"]), "toxicity-examples")
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    counts = texts.mapInPandas(_count_terms, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.sum(F.col("clean") + F.col("toxic")).cast("double").alias("both")
    )
    apart = F.col("toxic") * float(clean) - F.col("clean") * float(toxic)
    square = (clean + toxic) * apart * apart / (F.col("both") * (clean + toxic - F.col("both")) * float(clean * toxic))
    telling = counts.where((F.col("both") < clean + toxic) & F.lit(clean * toxic > 0)).where(square > UNEQUAL).orderBy("term").collect()
    idf = np.log((1 + clean + toxic) / (1 + np.array([r["both"] for r in telling]))) + 1
    stands_for = {label: totals[label] / max(sizes.get(label, 0), 1) for label in totals}
    vectors = TextVectors([r["term"] for r in telling], idf)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.pandas_udf("terms array<long>, weights array<double>")
    def vector(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value(text) for text in batch], columns=["terms", "weights"])

    rows = texts.select("id", "label", vector("text").alias("vector")).select("id", "label", "vector.*").collect()
    return ToxicityIndex(vectors, sorted(rows, key=lambda r: r["id"]), stands_for, rate)


def score_toxicity(docs: DataFrame, index: ToxicityIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``score`` (0 to 1, the probability of the toxic
    label) and ``evidence`` (ids of the nearest examples). A text without words, or null,
    gets the share of toxic labels; so does every text when there are no examples. Repeated
    rows are each returned, with equal scores."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<long>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([shared.value.score(text) for text in batch], columns=["score", "evidence"])

    return docs.select(F.col(id_col), scored(F.col(text_col)).alias("s")).select(id_col, "s.*")
