"""Approximate nearest neighbours by counting collisions around the query.

Every vector is projected on ``PROJECTIONS`` random lines. For one query, a window
around its own place on each line holds the vectors that collide with it there. The
windows start narrow and widen by ``WIDEN`` (virtual rehashing: the sorted lines stay as
they are), and a vector that collides on at least ``COLLISIONS`` of the lines has its
distance computed. A vector as far away as the k-th found so far lies in a window of half
width ``REACH`` times that distance on 3 of 4 lines; once windows are that wide, a nearer
one has most likely been counted, and the search ends.

Candidates are searched in the blocks in which Spark reads them, so all of them are
indexed and none is moved; each block gives its k nearest, and these are merged. Queries
are sent in groups of at most ``QUERIES``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 48
COLLISIONS = 28
REACH = 1.15
WIDEN = 1.4
QUERIES = 20_000


class CollisionIndex:
    """The sorted lines of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], PROJECTIONS))
        places = vectors @ self.lines
        self.order = np.argsort(places, axis=0).T.copy()
        self.places = np.sort(places, axis=0).T.copy()

    def nearest(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, distances) of about the k nearest other vectors, ties to the smaller id."""
        centre = query @ self.lines
        counts = np.zeros(len(self.ids), np.int16)
        seen = self.ids == own_id
        ids, distances = np.empty(0, np.int64), np.empty(0)
        middle = [int(np.searchsorted(line, c)) for line, c in zip(self.places, centre)]
        low, high = list(middle), list(middle)
        half = max(np.median([abs(line[min(m, len(line) - 1)] - c) for line, m, c in zip(self.places, middle, centre)]), 1e-9)
        while not seen.all():
            whole = True
            for i, (line, order) in enumerate(zip(self.places, self.order)):
                begin, end = np.searchsorted(line, (centre[i] - half, centre[i] + half + 1e-12))
                begin, end = min(begin, low[i]), max(end, high[i])
                counts[order[begin : low[i]]] += 1
                counts[order[high[i] : end]] += 1
                low[i], high[i] = begin, end
                whole &= begin == 0 and end == len(line)
            new = np.flatnonzero((counts >= COLLISIONS) & ~seen)
            if len(new):
                seen[new] = True
                ids = np.append(ids, self.ids[new])
                distances = np.append(distances, np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1)))
                best = np.lexsort((ids, distances))
                ids, distances = ids[best], distances[best]
                # A repeated row must not take the place of another neighbour.
                once = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (distances[1:] != distances[:-1])))[:k]
                ids, distances = ids[once], distances[once]
            if whole or len(ids) == k and half >= REACH * distances[-1]:
                break
            half *= WIDEN
        return ids, distances


def _usable(vector: str) -> str:
    """Vectors that are null, zero or hold a null or non-finite component take no part."""
    return (
        f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
        f"and exists({vector}, x -> x <> 0)"
    )


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, ``id_col``, score) of the k nearest ``vectors`` of each of the
    ``queries``, by Euclidean distance in double precision, nearest first and ties to the
    smaller id; a query's own id is left out.

    Null, zero and non-finite vectors take no part, neither do null ids; vectors of
    another length than the query's are no candidates. Rows that repeat an id and
    distance count once."""
    def clean(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        return df.where("id is not null").where(_usable("v"))

    wanted = clean(queries).dropDuplicates(["id"])
    groups = math.ceil(wanted.count() / QUERIES) or 1
    wanted = wanted.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    spark = vectors.sparkSession
    found = []
    for group in range(groups):
        rows = wanted.where(F.col("group") == group).select("id", "v").collect()
        shared = spark.sparkContext.broadcast([(r["id"], np.array(r["v"])) for r in rows])

        def search(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for length, block in frame.groupby(frame["v"].map(len)):
                    index = CollisionIndex(block["id"].to_numpy(), np.stack(block["v"].tolist()))
                    for query_id, query in shared.value:
                        if len(query) == length:
                            ids, distances = index.nearest(query_id, query, k)
                            yield pd.DataFrame({"query_id": query_id, "id": ids, "score": distances})

        found.append(clean(vectors).mapInPandas(search, "query_id long, id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        reduce(DataFrame.union, found).distinct()
        .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
