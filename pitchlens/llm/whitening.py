"""Whitening of embeddings by spectral divide and conquer.

The covariance is summed over all distinct vectors by Spark tasks. Its eigenvectors come from polar
decompositions: that of the covariance minus a shift has eigenvalues of 1 and -1 only, which gives the
projector on the subspace above the shift. The covariance is then split into one block per side, and
each is split again until one component is left. Polar factors are found by dynamically
weighted Halley steps on QR decompositions (QDWH). The directions are broadcast, and every vector is
projected where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm.storage import read_table, staged

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
COMPONENTS = 16
#: Entries beyond this have no place on the integer grid, whose sums must fit 64 bits.
LARGEST = 2.0**34
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix."""
    x = a / np.linalg.norm(a)
    n, low = len(a), EPS
    for _ in range(60):
        square = low * low
        d = np.cbrt(4 * (1 - square) / (square * square))
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        new = b / c * x + (weight - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (weight + b * square) / (1 + c * square))
        done = np.linalg.norm(new - x) <= np.cbrt(EPS) * 1e-3 and 1 - low <= 10 * EPS
        x = new
        if done:
            break
    return x


def invariant_subspaces(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first k columns span the eigenvectors above a shift, and k."""
    n = len(a)
    spread = np.linalg.norm(a - np.trace(a) / n * np.eye(n))
    for part in (0.0, 0.05, -0.05, 0.11, -0.11, 0.23, -0.23):
        projector = (polar_factor(a - (np.trace(a) / n + part * spread / np.sqrt(n)) * np.eye(n)) + np.eye(n)) / 2
        k = round(np.trace(projector))
        if 0 < k < n and np.linalg.norm(projector @ projector - projector) < 1e-10 * n:
            start = np.random.default_rng(n).normal(size=(n, n))
            start[:, :k] = projector @ (projector @ start[:, :k])
            basis, _ = np.linalg.qr(start)
            return basis, k
    return np.eye(n), 0


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and the unit eigenvectors, as columns."""
    scale = np.linalg.norm(covariance)
    vectors, found = np.eye(len(covariance)), np.zeros(len(covariance))
    blocks = [(0, len(covariance), covariance)]
    while blocks:
        first, last, a = blocks.pop()
        mean = np.trace(a) / max(1, len(a))
        k = 0
        if len(a) > 1 and np.linalg.norm(a - mean * np.eye(len(a))) > 4 * EPS * scale:
            basis, k = invariant_subspaces(a)
        if k:
            vectors[:, first:last] = vectors[:, first:last] @ basis
            turned = basis.T @ a @ basis
            blocks += [(first, first + k, turned[:k, :k]), (first + k, last, turned[k:, k:])]
        else:
            found[first:last] = np.diag(a)
    order = np.argsort(-found, kind="stable")
    return found[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening; `directions` (dimension x components) are eigenvectors over the root of their eigenvalue."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: list[float | None]
    identity_error: float | None


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x) of the rows of `embeddings` whose vector has no null, no non-finite and no entry over LARGEST."""
    inside = F.forall("embedding", lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)) & ~F.isnan(c))
    step = lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT).cast("long") + OFFSET
    return (embeddings.where(F.col("embedding").isNotNull() & inside & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", step).alias("x")))


def vectors_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(len(batch), -1)


def dimension_sums(vectors: DataFrame, dimension: int) -> np.ndarray:
    """The exact sum of each dimension of `vectors` (x)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dimension, np.int64)
        for batch in batches:
            total += vectors_of(batch).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimension)), pa.array(total)], names=["i", "total"])

    rows = vectors.mapInArrow(add, "i long, total long").groupBy("i").agg(F.sum("total").alias("total")).collect()
    return np.array([row.total for row in sorted(rows)], np.int64)


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Covariance of the `n` centred vectors (x), each projected on `directions` before multiplying."""
    width = directions.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            projected = (vectors_of(batch) - mean) @ directions
            total += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["i", "total"])

    rows = vectors.mapInArrow(multiply, "i long, total double").groupBy("i").agg(F.sum("total").alias("total")).collect()
    return np.array([row.total for row in sorted(rows)]).reshape(width, width) / n


def fit(embeddings: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Fit up to `most` components on the distinct grid vectors of `embeddings`; None if there is no vector.

    Only vectors of the commonest length count (of equally common ones, the longest). Sums and
    products are combined by Spark; what reaches the driver is one matrix of the vectors' length squared.
    """
    distinct = staged(grid_vectors(embeddings).select("x").distinct(), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().collect()
    if not lengths:
        return None
    n, dimension = max((row["count"], row["size"]) for row in lengths)
    vectors = distinct.where(F.size("x") == dimension)
    sums = dimension_sums(vectors, dimension)
    mean = sums / n
    values, directions = components(covariance(vectors, n, mean, np.eye(dimension)))
    values, total = values[:most], values.sum()
    spread = values > dimension * EPS * values[0]
    scaled = np.where(spread, directions[:, :most] / np.sqrt(np.where(spread, values, 1)), np.nan)
    error = None
    if spread.any():
        error = float(np.abs(covariance(vectors, n, mean, scaled[:, spread]) - np.eye(spread.sum())).max())
    return Whitening(n, sums, scaled, [float(e / total) if total > 0 else None for e in values], error)


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) of each row of `embeddings` with a usable vector of the fitted length.

    `deviation` is the squared distance from the mean in units of 1 / n, as an exact integer, or
    null if it doesn't fit 64 bits. A component without any spread has a null coordinate.
    """
    shared = embeddings.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, directions = shared.value.n, shared.value.sums, shared.value.directions
        for batch in batches:
            x = vectors_of(batch)
            apart = n * x - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            whitened = (x - sums / n) @ directions
            coordinates = pa.array(whitened.ravel(), mask=np.isnan(whitened.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array((np.where(fits[:, None], apart, 0) ** 2).sum(axis=1), mask=~fits),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * directions.shape[1], pa.int32()), coordinates)],
                names=["vec_id", "deviation", "whitened"])

    return (grid_vectors(embeddings).where(F.size("x") == len(model.sums))
            .mapInArrow(project, "vec_id long, deviation long, whitened array<double>"))


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened coordinates of every usable row of `embeddings`, one row per component."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    model = fit(embeddings)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    explained = F.array(*(F.lit(e).cast("double") for e in model.explained))
    return (whiten(embeddings, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error")))
