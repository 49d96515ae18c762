"""Whiten embeddings along the leading eigenvectors of their covariance.

Spark adds up means and the covariance, one small matrix for each task. The
eigenvalues are then found by slicing the spectrum: by Sylvester's law the
negative pivots of an LDLᵀ factorisation of the shifted covariance count the
eigenvalues below the shift. The covariance is turned to tridiagonal form once,
so that a count takes a few operations for each dimension. Bisection on that count isolates each leading
eigenvalue, Rayleigh quotient iteration converges to it cubically, and two more
counts just beside the result certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEADING = 8
# Tasks that add up matrices; more would only make more of them to add.
TASKS = 512


class Inertia:
    """Counts of the eigenvalues of a symmetric matrix below any shift."""

    def __init__(self, matrix: np.ndarray):
        rest = matrix.copy()
        for k in range(len(rest) - 2):  # Householder reflections keep the eigenvalues
            mirror = rest[k + 1 :, k].copy()
            length = np.copysign(np.linalg.norm(mirror), mirror[0])
            mirror[0] += length
            if length:
                mirror /= np.linalg.norm(mirror)
                block = rest[k + 1 :, k + 1 :]
                moved = block @ mirror
                change = np.outer(mirror, moved - (mirror @ moved) * mirror)
                block -= 2 * (change + change.T)
            rest[k + 1, k] = -length
        self.diagonal = np.diag(rest).tolist()
        self.squares = [0.0, *(np.diag(rest, -1) ** 2).tolist()]
        self.tiny = float(np.finfo(float).tiny)

    def below(self, shift: float) -> int:
        """The number of negative pivots of LDLᵀ; a pivot of zero counts as negative."""
        pivot, count = 1.0, 0
        for entry, square in zip(self.diagonal, self.squares, strict=True):
            pivot = entry - shift - square / pivot or -self.tiny
            count += pivot < 0
        return count


def _refine(matrix: np.ndarray, found: np.ndarray, start: float, width: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of an interval, at right angles to the vectors found before."""
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    value = start
    for step in range(50):
        shifted = matrix - value * np.eye(len(matrix))
        try:
            solved = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            solved = np.linalg.solve(shifted + width * np.eye(len(matrix)), vector)
        for _ in range(2):
            solved = solved - found.T @ (found @ solved)
        vector = solved / np.linalg.norm(solved)
        quotient = float(vector @ matrix @ vector)
        # The first steps keep the shift, so that the iteration settles on the isolated value.
        if step >= 2:
            if abs(quotient - value) <= width / 16:
                return quotient, vector
            value = quotient
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int = LEADING) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Values that are zero to rounding are left out. Equal eigenvalues get vectors
    at right angles to each other.
    """
    dims = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max()) if dims else 0.0
    width = 64 * np.finfo(float).eps * bound
    values, vectors = [], np.empty((0, dims))
    count_below = Inertia(matrix).below
    for number in range(1, min(most, dims) + 1):
        below = dims - number
        # From here on: at most `below` eigenvalues lie under `low`, and more than that under `high`.
        low, high = -width, bound + width
        if count_below(16 * width) > below:
            break
        while high - low > width and (count_below(low) != below or count_below(high) != below + 1):
            middle = (low + high) / 2
            low, high = (low, middle) if count_below(middle) > below else (middle, high)
        while True:
            value, vector = _refine(matrix, vectors, (low + high) / 2, width)
            certain = count_below(value - 8 * width) <= below < count_below(value + 8 * width)
            if certain or high - low <= width:
                break
            middle = (low + high) / 2
            low, high = (low, middle) if count_below(middle) > below else (middle, high)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


@dataclass(frozen=True)
class Steps:
    """Vectors as whole numbers: ``floor(scale * entry) + offset``."""

    scale: int
    offset: int

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return np.floor(self.scale * vectors).astype(np.int64) + self.offset


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _add_up(vectors: DataFrame, dims: int, part, kind: str) -> np.ndarray:
    """The sum over all vectors of ``part``, a function from a block of them to an array of fixed size."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            own = part(_matrix(batch.column(0), dims)).ravel()
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = vectors.select("vector").coalesce(TASKS).mapInArrow(of_task, f"cell long, value {kind}")
    # One row for each cell of the array, whose size depends on the number of dimensions alone.
    found = sorted(cells.groupBy("cell").agg(F.sum("value").alias("value")).collect())
    return np.array([r["value"] for r in found])


def covariance(vectors: DataFrame, dims: int, count: int, shape) -> np.ndarray:
    """Covariance (divisor ``count``) of ``shape`` applied to all vectors, which must centre them."""

    def products(block: np.ndarray) -> np.ndarray:
        centred = shape(block)
        return centred.T @ centred

    total = _add_up(vectors, dims, products, "double")
    size = round(len(total) ** 0.5)
    return total.reshape(size, size) / count


def whiten(embeddings: DataFrame, key: str, steps: Steps, most: int = LEADING) -> DataFrame:
    """The leading whitened components of every vector in the column ``vector``.

    Vectors that are null, empty or hold a null or non-finite entry are dropped;
    the others must have one length. All of them, turned into whole numbers by
    ``steps``, are the list that means and covariance are fitted on. Returns a
    row for each vector and component (from 1, by falling eigenvalue): the
    ``key``, ``component``, ``n`` (vectors), ``deviation`` (exact sum over
    dimensions of ``(n*x - sums)**2``; null beyond the range of a long),
    ``whitened``, ``explained`` (the component's part of the total variance) and
    ``identity_error`` (how far the covariance of the result is from the
    identity). Components without variance are left out, so equal vectors give
    no rows. Repeated rows count each time.
    """
    vectors = embeddings.select(key, "vector").where(_usable(F.col("vector")) & (F.size("vector") > 0))
    schema = f"{key} {embeddings.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    first = vectors.select(F.size("vector")).first()
    if first is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    dims = first[0]

    def sums_and_count(block: np.ndarray) -> np.ndarray:
        return np.append(steps(block).sum(axis=0), len(block))

    *sums, count = _add_up(vectors, dims, sums_and_count, "long").tolist()
    sums, mean = np.array(sums), np.array(sums) / count

    def centred(block: np.ndarray) -> np.ndarray:
        return steps(block) - mean

    fitted = covariance(vectors, dims, count, centred)
    values, axes = leading_eigenpairs(fitted, most)
    if not len(values):
        return embeddings.sparkSession.createDataFrame([], schema)
    project = (axes / np.sqrt(values)[:, None]).T
    explained = values / np.trace(fitted)
    error = float(np.abs(covariance(vectors, dims, count, lambda block: centred(block) @ project) - np.eye(len(values))).max())

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _matrix(batch.column(1), dims)
            apart = count * steps(block) - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * 0.999
            deviation = np.where(fits, (apart * apart).sum(axis=1), 0)
            each = len(values)
            keys = batch.column(0).take(pa.array(np.repeat(np.arange(len(block)), each)))
            columns = [
                np.tile(np.arange(1, each + 1, dtype=np.int32), len(block)),
                np.full(len(block) * each, count),
                pa.array(np.repeat(deviation, each), mask=np.repeat(~fits, each)),
                (centred(block) @ project).ravel(),
                np.tile(explained, len(block)),
                np.full(len(block) * each, error),
            ]
            names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays([keys, *[c if isinstance(c, pa.Array) else pa.array(c) for c in columns]], names)

    return vectors.mapInArrow(result, schema)
