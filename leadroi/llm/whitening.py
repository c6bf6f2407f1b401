"""Whiten embeddings: centre them and turn them so that their leading components are independent.

Spark works out the means and the centred covariance over all distinct vectors.  The covariance of
vectors of d entries has d x d cells however many vectors there are, so its components are found
on the driver: Householder reflections make it tridiagonal, Sturm counts and bisection give the
leading eigenvalues, and inverse iteration their vectors.  Executors then project all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadroi.llm.storage import stored

#: Entries become whole numbers, so that nearly equal vectors are equal and sums are exact: SCALE steps
#: to one, and SHIFT above zero.
SCALE, SHIFT = 64, 1_000_000
#: Larger entries would overflow the exact sums; a vector that holds one is left out like one with infinities.
LARGEST = float(1 << 24)
COMPONENTS = 16
EPSILON = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the reflections that lead to it."""
    a = np.array(matrix, float)
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length > 0 else v
        reflections.append(v)
        # H A H of the rest of the matrix, for H = 1 - 2 v v'.
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = p - (v @ p) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
    return a.diagonal().copy(), a.diagonal(-1).copy(), reflections


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, falling.

    The signs of the pivots of T - x tell how many eigenvalues lie below x, which halves the interval
    of each eigenvalue until no number lies within it.
    """
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = EPSILON * max(np.abs(low[0]), np.abs(high[0]), np.finfo(float).tiny / EPSILON)
    low, high = low - tiny, high + tiny
    below = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        found, pivot = np.zeros(count, int), np.ones(count)
        for d, b in zip(diagonal, np.concatenate([[0], off])):
            pivot = d - middle - b * b / pivot
            pivot = np.where(np.abs(pivot) < tiny * EPSILON, -tiny * EPSILON, pivot)
            found += pivot < 0
        low, high = np.where(found <= below, middle, low), np.where(found <= below, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, value: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve (T - value) x = right by elimination with row exchanges."""
    n = len(diagonal)
    d, up, upper, y = list(diagonal - value), [*off, 0.0], [0.0] * n, list(right)
    for i, low in enumerate(off):
        if abs(d[i]) >= abs(low):
            factor = low / d[i] if d[i] else 0.0
            d[i + 1] -= factor * up[i]
            y[i + 1] -= factor * y[i]
        else:
            factor = d[i] / low
            d[i], up[i], upper[i], d[i + 1], up[i + 1] = low, d[i + 1], up[i + 1], up[i] - factor * d[i + 1], -factor * up[i + 1]
            y[i], y[i + 1] = y[i + 1], y[i] - factor * y[i + 1]
    x = np.zeros(n + 2)
    for i in reversed(range(n)):
        pivot = d[i] if abs(d[i]) > tiny else tiny
        x[i] = (y[i] - up[i] * x[i + 1] - upper[i] * x[i + 2]) / pivot
    return x[:n]


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix as columns, for falling eigenvalues.

    Inverse iteration finds nearly the same vector for eigenvalues that lie close together, so each
    is kept orthogonal to the ones before it in its cluster.
    """
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0), np.finfo(float).tiny)
    random = np.random.default_rng(11)
    out = np.zeros((len(diagonal), len(values)))
    start = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * norm:
            start = k
        cluster = out[:, start:k]
        x = random.standard_normal(len(diagonal))
        for _ in range(5):
            x = _solve(diagonal, off, value - (k - start) * EPSILON * norm, x / np.linalg.norm(x), EPSILON * norm)
            x = x / np.linalg.norm(x)
            for _ in range(2):
                x = x - cluster @ (cluster.T @ x)
        out[:, k] = x / np.linalg.norm(x)
    return out


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Directions without variance are no components.
    """
    diagonal, off, reflections = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(count, len(diagonal)))
    values = values[values > len(diagonal) * EPSILON * np.trace(covariance)]
    vectors = eigenvectors(diagonal, off, values)
    for k, v in reversed(list(enumerate(reflections, 1))):
        vectors[k:] -= 2 * np.outer(v, v @ vectors[k:])
    return values, vectors


class Whitening(NamedTuple):
    """What was fitted: number of vectors, sums of their entries, and components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total_variance: float
    identity_error: float


def grid(embedding: Column) -> Column:
    """An embedding in whole numbers, or null if it is null, or holds a null, infinite or huge entry."""
    sound = F.forall(embedding, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))
    return F.when(sound, F.transform(embedding, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT))


def _total(vectors: DataFrame, kind: str, cells: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of cells(vectors) over all batches of vectors, an array of the same length for each batch."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = cells(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    sums = vectors.mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return sums.orderBy("cell").toPandas()["value"].to_numpy()


def fit(vectors: DataFrame, count: int) -> Whitening | None:
    """Means and leading components of whole-number vectors (x) of equal length, each distinct one once."""
    distinct = stored(vectors.select("x").distinct())
    n = distinct.count()
    if not n:
        return None
    sums = _total(distinct, "long", lambda x: x.sum(0))
    upper = np.triu_indices(len(sums))

    def products(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return (centred.T @ centred)[upper]

    covariance = np.zeros((len(sums), len(sums)))
    covariance[upper] = _total(distinct, "double", products) / n
    covariance = covariance + np.triu(covariance, 1).T
    values, vectors = leading_components(covariance, count)
    whitened = vectors / np.sqrt(values)
    error = np.abs(whitened.T @ covariance @ whitened - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, values, vectors, float(np.trace(covariance)), float(error))


def whiten(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of embeddings (vec_id, embedding).

    There is a row for each embedding and component, at most `count` of them by falling variance.
    whitened is the embedding's place along the component, with a variance of one over the n distinct
    vectors; explained is the component's share of the whole variance, and identity_error how far the
    whitened covariance is from the identity.  deviation is the squared distance from the mean, exact
    in units of 1 / n; null where it exceeds a long.

    Embeddings that are null, empty or hold null, infinite or huge entries have no rows, nor do those
    whose length isn't the commonest (of equally common ones, the greatest).  Equal vectors count once in
    the fit and all have their rows.  Without any variance there are no components, and so no rows.
    """
    rows = embeddings.select("vec_id", grid(F.col("embedding")).alias("x")).filter("size(x) > 0")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.filter(F.size("x") == (length["length"] if length else 0))
    fitted = fit(rows, count)
    shape = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return embeddings.sparkSession.createDataFrame([], shape.format(embeddings.schema["vec_id"].dataType.simpleString()))
    shared = embeddings.sparkSession.sparkContext.broadcast((fitted.n, fitted.sums, fitted.vectors / np.sqrt(fitted.values)))

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        n, sums, components = shared.value
        off = n * np.stack(x.to_numpy()) - sums
        fits = np.square(off.astype(float)).sum(1) < 9e18
        deviation = pd.Series(np.square(off).sum(1), dtype="Int64").where(fits)
        return pd.DataFrame({"deviation": deviation, "whitened": list(off / n @ components)})

    explained = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.values]).cast("array<double>")
    placed = rows.select("vec_id", project("x").alias("placed")).select("vec_id", "placed.deviation", F.posexplode("placed.whitened").alias("place", "whitened"))
    return placed.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of a folder along their 16 leading components."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
