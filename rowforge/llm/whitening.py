"""Whitening of quantised embeddings: centred, turned to their principal components and
scaled, so that every component has variance 1 and none follows another.

The vectors hold whole numbers, so counts, sums and deviations from the mean are exact.

1. Each distinct vector is kept once, so that copies don't pull the components their way.
2. Tasks sum the distinct vectors, then the products of their centred entries. What goes to
   the driver depends on the length of the vectors, not on their number.
3. Householder reflections make the covariance tridiagonal. Counting sign changes of Sturm
   sequences closes in on its largest eigenvalues, and inverse iteration finds their
   vectors. Those of close eigenvalues are kept at right angles to each other.
4. The components are sent to all tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.session import stored

COMPONENTS = 16
EPSILON = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and side diagonal of a symmetric matrix after Householder reflections, and
    the unit vectors of these reflections, in order."""
    a = np.array(matrix, float)
    reflections = []
    for i in range(len(a) - 2):
        v = np.zeros(len(a))
        v[i + 1 :] = a[i + 1 :, i]
        v[i + 1] += np.copysign(np.linalg.norm(v), v[i + 1])
        length = np.linalg.norm(v)
        if length > 0:
            v /= length
            p = a @ v
            w = 2 * (p - (v @ p) * v)
            a -= np.outer(v, w) + np.outer(w, v)
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues, largest first, each halved down to double precision."""
    around = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    size = np.abs(diagonal).max() + around.max()
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    smallest = max(size * EPSILON**2, np.finfo(float).tiny)
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high) & (high - low > size * EPSILON / 4)).any():
            return middle
        # The number of negative pivots is that of eigenvalues below the middle.
        pivot = np.ones(k)
        below = np.zeros(k, int)
        for d, s in zip(diagonal, np.append(0, side)):
            pivot = d - middle - s * s / pivot
            pivot = np.where(np.abs(pivot) < smallest, -smallest, pivot)
            below += pivot < 0
        above = len(diagonal) - below > np.arange(k)
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solved(diagonal: np.ndarray, side: np.ndarray, value: float, right: np.ndarray) -> np.ndarray:
    """x of (T - value) x = right, by elimination with row exchanges; pivots of zero are
    replaced by tiny ones, which is what makes x point along the eigenvector."""
    n = len(diagonal)
    tiny = (np.abs(diagonal).max() + np.abs(side).max(initial=0)) * EPSILON or 1.0
    d, x = (diagonal - value).tolist(), right.tolist()
    up, up2, low = [*side.tolist(), 0.0], [0.0] * n, side.tolist()
    for i in range(n - 1):
        if abs(low[i]) > abs(d[i]):
            d[i], low[i] = low[i], d[i]
            up[i], d[i + 1] = d[i + 1], up[i]
            up2[i], up[i + 1] = up[i + 1], 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        d[i] = d[i] if abs(d[i]) > tiny else tiny
        factor = low[i] / d[i]
        d[i + 1] -= factor * up[i]
        up[i + 1] -= factor * up2[i]
        x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        d[i] = d[i] if abs(d[i]) > tiny else tiny
        if i < n - 1:
            x[i] -= up[i] * x[i + 1]
        if i < n - 2:
            x[i] -= up2[i] * x[i + 2]
        x[i] /= d[i]
    return np.array(x)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix, largest first, and their unit
    vectors, one in each row."""
    diagonal, side, reflections = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, side, k)
    rng = np.random.default_rng(len(matrix))
    close = 1e-3 * (np.abs(values).max(initial=0) or 1.0)
    vectors: list[np.ndarray] = []
    for i, value in enumerate(values):
        begin = i
        while begin and values[begin - 1] - values[begin] <= close:
            begin -= 1
        cluster = np.array(vectors[begin:]).reshape(-1, len(matrix))
        x = rng.standard_normal(len(matrix))
        for _ in range(4):
            x = _solved(diagonal, side, value, x / np.abs(x).max())
            for _ in range(2):  # the second pass removes what rounding left
                x -= cluster.T @ (cluster @ x)
                x /= np.linalg.norm(x)
        vectors.append(x)
    out = np.array(vectors).reshape(-1, len(matrix))
    for v in reversed(reflections):
        out -= 2 * np.outer(out @ v, v)
    return values, out


@dataclass
class Whitening:
    """What the distinct vectors tell: their number, sums and leading components."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray  # share of the whole variance

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """n times the vectors less their mean: exact, as whole numbers."""
        return self.n * vectors - self.sums

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.deviations(vectors) / self.n @ self.components.T / np.sqrt(self.variances)


def _rows(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _products(vectors: DataFrame, centred) -> np.ndarray:
    """The sum over all vectors of the products of any two of their ``centred`` entries."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = centred(_rows(batch.column("x")))
            total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "product"])

    found = vectors.mapInArrow(summed, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product").alias("product"))
    found = found.toPandas()  # as many rows as a vector has pairs of entries
    out = np.zeros((found["i"].max() + 1,) * 2)
    out[found["i"], found["j"]] = out[found["j"], found["i"]] = found["product"]
    return out


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from distinct vectors in the column ``x``, all of one length. None if they
    are all alike or there are none. Directions without variance are no components."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column("x"))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(rows.shape[1])), pa.array(rows.sum(axis=0))], ["i", "total"])

    totals = vectors.mapInArrow(summed, "i long, total long").groupBy("i").agg(F.sum("total").alias("total"))
    sums = np.array([r["total"] for r in totals.orderBy("i").collect()], np.int64)  # one for each entry of a vector
    n = vectors.count()
    if not len(sums):
        return None
    covariance = _products(vectors, lambda rows: (n * rows - sums) / n) / n
    values, found = leading_components(covariance, min(components, len(sums)))
    kept = values > len(sums) * EPSILON * max(values.max(), 0)
    return Whitening(n, sums, values[kept], found[kept], values[kept] / np.trace(covariance)) if kept.any() else None


def whiten(docs: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each vector and component: ``id_col``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (the sum of the squares of n times
    the vector less the sum of all distinct ones; null if over 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (the
    largest difference between the whitened vectors' covariance and the identity).

    ``vector_col`` holds arrays of whole numbers. Vectors that are null or empty or hold a
    null are left out, and so are those of another length than the most frequent (of
    equally frequent ones the longest). Repeated rows are each returned. If all vectors are
    alike, nothing varies and there are no rows."""
    given = docs.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("x"))
    given = given.where("size(x) > 0 and forall(x, e -> e is not null)")
    length = given.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    given = given.where(F.size("x") == (length["length"] if length else 0))
    distinct = stored(given.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components)
    if model is None:
        empty = "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error"
        return given.limit(0).selectExpr(f"id `{id_col}`", *empty)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spread = _products(distinct, lambda rows: shared.value.whitened(rows)) / model.n
    error = float(np.abs(spread - np.eye(len(spread))).max())

    @F.pandas_udf("deviation long, whitened array<double>")
    def projected(column: pd.Series) -> pd.DataFrame:
        rows = np.array(column.tolist(), np.int64).reshape(len(column), len(model.sums))
        far = shared.value.deviations(rows)
        if float(np.abs(far).max(initial=0)) ** 2 * far.shape[1] < 2**62:
            squares = (far * far).sum(axis=1).tolist()
        else:
            squares = [sum(e * e for e in row) for row in far.tolist()]
        squares = pd.Series([s if s < 2**63 else None for s in squares], dtype="Int64")
        return pd.DataFrame({"deviation": squares, "whitened": list(shared.value.whitened(rows))})

    found = given.select("id", projected("x").alias("found"))
    return found.select("id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened")).select(
        F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        "deviation", "whitened", F.get(F.lit(model.explained.tolist()), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
