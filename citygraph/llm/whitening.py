"""Whitening vectors along the leading axes of their covariance.

The leading eigenvalues are found by slicing the spectrum: the signs of the pivots of an LDL' factorisation
of the covariance less a shift tell how many eigenvalues lie above that shift. Halving a range of shifts
isolates each eigenvalue, Rayleigh quotient iteration then converges on it cubically, and two more counts,
just below and just above, prove that it has the number it is given.

Only sums go to the driver, as many as the square of the vectors' length. They are taken by tasks over distinct
vectors, so a vector that is stored a million times weighs as one."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygraph.llm.vector_search import whole_vectors
from citygraph.session import checkpoint_root

SCALE = 256
_EPSILON = float(np.finfo(float).eps)
_LONG = 2 ** 63


class Axes(NamedTuple):
    """Unit axes by falling variance, one a row, and the mean, size and total variance of the vectors they fit."""

    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    count: int
    sums: list[int]


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its LDL' factorisation."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    tiny = _EPSILON ** 2 * max(float(np.abs(matrix).max(initial=0)), 1e-290)
    for i in range(len(rest)):
        pivot = rest[i, i] if abs(rest[i, i]) > tiny else -tiny
        above += pivot > 0
        column = rest[i + 1:, i]
        rest[i + 1:, i + 1:] -= np.outer(column / pivot, column)
    return above


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix without negative ones, and their unit vectors
    as rows. Equal eigenvalues get vectors at right angles."""
    size = len(matrix)
    values, vectors = np.zeros(min(wanted, size)), np.zeros((min(wanted, size), size))
    scale = float(np.abs(matrix).sum(1).max(initial=0)) or 1.0
    precision = 8 * size * _EPSILON * scale
    for number in range(1, len(values) + 1):
        low, high = -precision, scale + precision
        found = vectors[:number - 1]
        apart = lambda v: v - found.T @ (found @ v)
        while True:
            # One eigenvalue, or some that can't be told apart, lies between low and high.
            while high - low > precision and (
                    eigenvalues_above(matrix, low) > number or eigenvalues_above(matrix, high) < number - 1 or high - low > scale / 64):
                middle = (low + high) / 2
                low, high = (middle, high) if eigenvalues_above(matrix, middle) >= number else (low, middle)
            value, vector = _rayleigh(matrix, (low + high) / 2, apart, number, precision)
            if low - precision <= value <= high + precision and \
                    eigenvalues_above(matrix, value + precision) < number <= eigenvalues_above(matrix, value - precision):
                break
            if high - low <= precision:
                raise ArithmeticError(f"eigenvalue {number} has no proof")
            middle = (low + high) / 2
            low, high = (middle, high) if eigenvalues_above(matrix, middle) >= number else (low, middle)
        values[number - 1], vectors[number - 1] = max(value, 0.0), vector
    return values, vectors


def _rayleigh(matrix: np.ndarray, shift: float, apart, seed: int, precision: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` with its vector, at right angles to those that ``apart`` takes out."""
    vector = apart(np.random.default_rng(seed).normal(size=len(matrix)))
    vector /= np.linalg.norm(vector)
    for step in range(30):
        shifted = matrix - shift * np.eye(len(matrix))
        try:
            solved = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:
            solved = np.linalg.solve(shifted + precision / 8 * np.eye(len(matrix)), vector)
        solved = apart(solved / np.linalg.norm(solved))
        solved = apart(solved / np.linalg.norm(solved))
        vector = solved / np.linalg.norm(solved)
        value = float(vector @ matrix @ vector)
        # The first two steps keep the shift, so that the vector turns to the eigenvalue next to it.
        if step > 1 and np.linalg.norm(matrix @ vector - value * vector) <= precision / 4:
            break
        shift = value if step else shift
    return value, vector


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _spread(mean: np.ndarray, axes: np.ndarray | None = None):
    """A task function that sums the products of centred vectors, or of their places along ``axes``."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sums = 0.0, 0.0
        for batch in batches:
            if len(batch):
                centred = _matrix(batch.column(0)) - mean
                centred = centred if axes is None else centred @ axes.T
                total, sums = total + centred.T @ centred, sums + centred.sum(0)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([np.append(total, sums)])], ["sums"])
    return spread


def _covariance(vectors: DataFrame, mean: np.ndarray, count: int, axes: np.ndarray | None = None) -> np.ndarray:
    size = len(mean) if axes is None else len(axes)
    sums = vectors.select("vector").mapInArrow(_spread(mean, axes), "sums array<double>") \
        .select(F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("sum").alias("sum")).orderBy("at").collect()
    sums = np.array([r["sum"] for r in sums])
    left = sums[size * size:] / count
    return sums[:size * size].reshape(size, size) / count - np.outer(left, left)


def fit(vectors: DataFrame, components: int) -> Axes | None:
    """The leading axes of ``vectors(vector)``, which are distinct and of one length; None without vectors."""
    if not (count := vectors.count()):
        return None
    each = vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("sum"))
    sums = [int(r["sum"]) for r in each.orderBy("at").collect()]
    covariance = _covariance(vectors, np.array([s / count for s in sums]), count)
    variances, axes = leading_eigenpairs(covariance, components)
    return Axes(axes, variances, float(np.trace(covariance)), count, sums)


def deviations(vectors: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Sums of ``(count * x - sum) ** 2`` over each row, exact; None where that is no 64-bit number."""
    largest = count * max(abs(int(vectors.max(initial=0))), abs(int(vectors.min(initial=0)))) + max(map(abs, sums), default=0)
    if largest ** 2 * max(len(sums), 1) < _LONG:
        return ((vectors * count - np.array(sums, np.int64)) ** 2).sum(1).tolist()
    exact = (sum((count * x - s) ** 2 for x, s in zip(row, sums)) for row in vectors.tolist())
    return [d if d < _LONG else None for d in exact]


def _whiten(fitted: Axes, scaled: np.ndarray):
    mean, ranks = np.array([s / fitted.count for s in fitted.sums]), len(scaled)
    explained = fitted.variances / fitted.total_variance if fitted.total_variance else fitted.variances
    usable = np.abs(scaled).max(1, initial=0) > 0

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column(1))
            places = (vectors - mean) @ scaled.T
            owner = pa.array(np.repeat(np.arange(len(batch)), ranks))
            every = lambda values: np.tile(values, len(batch))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(owner), pa.array(every(np.arange(1, ranks + 1, dtype=np.int32))),
                pa.array(deviations(vectors, fitted.count, fitted.sums), pa.int64()).take(owner),
                pa.array(places.ravel(), mask=every(~usable)), pa.array(every(explained))],
                ["vec_id", "component", "deviation", "whitened", "explained"])
    return whiten


def whitened(vectors: DataFrame, components: int = 4, scale: int = SCALE) -> DataFrame:
    """The places of ``vectors(vec_id, embedding)`` along the leading axes of their covariance, in units of the
    standard deviation: ``vec_id, component, n, deviation, whitened, explained, identity_error``, a row for each
    vector and component.

    Entries count as ``floor(scale * entry)``. Vectors that are null or hold a null, infinite or undefined entry
    are left out. The fit uses the ``n`` distinct vectors; repeated rows each get their places. ``deviation`` is
    ``n`` squared times the squared distance from the mean, null beyond 64 bits; ``explained`` a component's
    share of the variance; ``identity_error`` how far the covariance of the places is from the identity. Along
    an axis without variance the place is null. Vectors of a rarer length than the most frequent one (of equally
    frequent ones, the longest) are left out. Without vectors the result is empty; other columns are not read."""
    checkpoint_root(vectors.sparkSession)
    usable = whole_vectors(vectors, scale)
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    usable = usable.where(F.size("vector") == length)
    distinct = usable.select("vector").distinct().checkpoint()
    columns = "vec_id bigint, component int, deviation bigint, whitened double, explained double"
    fitted = fit(distinct, components) if length else None
    if fitted is None:
        places, count, error = vectors.sparkSession.createDataFrame([], columns), 0, 0.0
    else:
        least = 8 * length * _EPSILON * max(fitted.total_variance, 0)
        known = fitted.variances > least
        scaled = np.where(known[:, None], fitted.axes, 0) / np.sqrt(np.where(known, fitted.variances, 1))[:, None]
        mean, count = np.array([s / fitted.count for s in fitted.sums]), fitted.count
        identity = _covariance(distinct, mean, count, scaled) - np.diag(known.astype(float))
        error = float(np.abs(identity).max(initial=0))
        places = usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector").mapInArrow(_whiten(fitted, scaled), columns)
    return places.select("vec_id", "component", F.lit(count).cast("bigint").alias("n"), "deviation", "whitened", "explained",
                         F.lit(error).alias("identity_error"))
