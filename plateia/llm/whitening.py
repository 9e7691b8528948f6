"""Whitening of embeddings with a covariance found by polarisation.

The covariance of two dimensions follows from variances alone: that of their sum, less
their own, is twice their covariance.  So the fit adds up squares of centred whole
numbers, for every dimension and for the sum of every two dimensions.  The numbers are
centred by the whole part of their mean before they are squared, and what is left of the
mean is taken off at the end, in integers of any size: every covariance is exact until
it becomes a double.

The sums are as many as the pairs of dimensions, whatever the number of rows; they and
the eigenvectors are worked out where the job starts.

Defined cases: incomplete vectors are left out, repeated rows count each, an empty table
gives an empty result, and components without variance are left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plateia.llm.vectors import exact, matrix, sum_over
from plateia.session import ship_with_tasks

#: Eigenvalues below this share of the total variance count as zero.
NO_VARIANCE = 1e-13

ship_with_tasks(__name__)


@dataclass
class Whitening:
    """A fitted whitening: ``base`` and ``rest / n`` add up to the mean."""

    n: int
    base: np.ndarray
    rest: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float


def covariance(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Row count, whole part and remainder of the mean, and the covariance matrix (divisor n)."""
    def totals(batch):
        rows = matrix(batch[column])
        return np.append(exact(rows, 40).sum(0), len(rows))

    *sums, n = sum_over(vectors, totals) or [0]
    base, rest = np.array([s // n for s in sums], np.int64), [s % n for s in sums]

    def squares(batch):
        rows = exact(matrix(batch[column]) - base)
        pairs = [((rows[:, first:first + 1] + rows[:, first + 1:]) ** 2).sum(0) for first in range(rows.shape[1])]
        return np.concatenate([(rows ** 2).sum(0), *pairs])

    found = iter(sum_over(vectors, squares) if n else [])
    size = len(sums)
    # n * n times each variance, as integers.
    own = [n * next(found) - r * r for r in rest]
    cov = np.diag([v / (n * n) for v in own]) if n else np.zeros((0, 0))
    for i in range(size):
        for j in range(i + 1, size):
            both = n * next(found) - (rest[i] + rest[j]) ** 2
            cov[i, j] = cov[j, i] = (both - own[i] - own[j]) / (2 * n * n)
    return n, base, np.array(rest, dtype=object), cov


def fit(vectors: DataFrame, column: str, most: int = 32) -> Whitening:
    """Fit on all rows; keeps the ``most`` components with the largest variance."""
    n, base, rest, cov = covariance(vectors, column)
    values, axes = np.linalg.eigh(cov)
    kept = [k for k in np.argsort(-values)[:most] if values[k] > NO_VARIANCE * np.trace(cov)]
    scaled = axes[:, kept] / np.sqrt(values[kept])
    error = np.abs(scaled.T @ cov @ scaled - np.eye(len(kept))).max(initial=0.0)
    return Whitening(n, base, rest, values[kept], axes[:, kept], values[kept] / np.trace(cov), float(error))


def whiten(vectors: DataFrame, column: str, fitted: Whitening, key: str = "vec_id") -> DataFrame:
    """``key``, ``whitened`` (one number per component) and ``deviation``.

    The deviation is the exact squared distance from the mean, times n squared.
    """
    n, rest = fitted.n, fitted.rest
    mean = np.array([r / n for r in rest]) if n else rest
    scaled = fitted.components / np.sqrt(fitted.variances)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = matrix(batch[column]) - fitted.base
            whitened = (rows - mean) @ scaled
            squares = (exact(rows) ** 2).sum(1).astype(object)
            deviation = n * n * squares - 2 * n * (rows.astype(object) @ rest) + int((rest ** 2).sum())
            lists = pa.FixedSizeListArray.from_arrays(whitened.ravel(), scaled.shape[1]).cast(pa.list_(pa.float64()))
            exactly = pa.array(map(str, deviation), pa.string()).cast(pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch[key], lists, exactly], [key, "whitened", "deviation"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, column).mapInArrow(run, f"{key} {kind}, whitened array<double>, deviation decimal(38,0)")
