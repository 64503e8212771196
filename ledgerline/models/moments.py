"""Linear models from means and covariances, which one aggregate gives for any groups of rows.

A linear fit and its R² depend on the rows only through their number, means and
covariances. These can be merged, so the rows outside of a fold are the merged
other folds. Cross-validation over any grid therefore reads the data once, and each
fit works on a small matrix, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Number of rows, means and population covariances of some columns, the label last."""

    n: int
    means: np.ndarray
    covariances: np.ndarray

    @staticmethod
    def merged(parts: Iterable[Moments]) -> Moments:
        parts = [p for p in parts if p.n]
        n = sum(p.n for p in parts)
        if not n:
            return Moments(0, np.zeros(0), np.zeros((0, 0)))
        means = sum(p.n * p.means for p in parts) / n
        spread = sum(p.n * (p.covariances + np.outer(p.means - means, p.means - means)) for p in parts)
        return Moments(n, means, spread / n)

    def of(self, columns: Sequence[int]) -> Moments:
        """The moments of some of the columns, in the given order."""
        at = np.array(columns)
        return Moments(self.n, self.means[at], self.covariances[np.ix_(at, at)])


@dataclass(frozen=True)
class Line:
    coefficients: np.ndarray
    intercept: float

    def r2(self, rows: Moments) -> float | None:
        """R² on the rows behind ``rows``; None if their label does not vary."""
        inputs, label = rows.covariances[:-1, :-1], rows.covariances[:-1, -1]
        variance = rows.covariances[-1, -1]
        if not rows.n or variance <= 0:
            return None
        w = self.coefficients
        bias = rows.means[-1] - self.intercept - w @ rows.means[:-1]
        return float(1 - (variance - 2 * w @ label + w @ inputs @ w + bias ** 2) / variance)


def moments_by(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> dict[tuple, Moments]:
    """Moments of ``columns`` for each combination of the ``by`` columns, which must be few."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    rows = df.groupBy(*by).agg(
        F.count("*").alias("n"), F.array(*[F.avg(c) for c in columns]).alias("means"),
        F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).alias("covariances")).collect()
    found = {}
    for row in rows:
        matrix = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, row.covariances):
            matrix[i, j] = matrix[j, i] = value
        found[tuple(row[b] for b in by)] = Moments(row.n, np.array(row.means), matrix)
    return found


def fit_line(rows: Moments, l1: Sequence[float] | float = 0.0, l2: Sequence[float] | float = 0.0,
             steps: int = 10_000, tolerance: float = 1e-13) -> Line:
    """Minimise half the mean squared error plus ``l1 |w|`` and ``l2 w² / 2`` for each coefficient w.

    Columns that do not vary get a coefficient of 0. Without an L1 penalty the solution is
    direct; with one, it is found by coordinate descent on the covariances.
    """
    inputs, label = rows.covariances[:-1, :-1], rows.covariances[:-1, -1]
    scale = np.sqrt(np.diag(inputs))
    varies = scale > 1e-12 * np.abs(rows.means[:-1])  # merging leaves a constant with a rounding error
    scale = np.where(varies, scale, 1.0)
    matrix, target = inputs / np.outer(scale, scale), label / scale
    l1, l2 = np.broadcast_to(l1, scale.shape) / scale, np.broadcast_to(l2, scale.shape) / scale ** 2
    if not l1.any():
        w = np.linalg.lstsq(matrix + np.diag(l2), target, rcond=None)[0]
    else:
        w = np.zeros(len(scale))
        for _ in range(steps):
            before = w.copy()
            for i in np.flatnonzero(varies):
                pull = target[i] - matrix[i] @ w + matrix[i, i] * w[i]
                w[i] = np.sign(pull) * max(abs(pull) - l1[i], 0) / (matrix[i, i] + l2[i])
            if np.abs(w - before).max() <= tolerance * max(1.0, np.abs(w).max()):
                break
    w = np.where(varies, w / scale, 0.0)
    return Line(w, float(rows.means[-1] - w @ rows.means[:-1]))


def elastic_net(rows: Moments, penalty: float, l1_share: float) -> Line:
    """Elastic net with its penalty on standardised inputs and label, as Spark's linear regression has it."""
    spread, label = np.sqrt(np.diag(rows.covariances)[:-1]), np.sqrt(rows.covariances[-1, -1])
    if not label:
        return Line(np.zeros(len(spread)), float(rows.means[-1]))
    return fit_line(rows, l1=penalty * l1_share * spread, l2=penalty * (1 - l1_share) / label * spread ** 2)


def tune_elastic_net(folds: Sequence[Moments], penalties: Sequence[float] = (0.01, 0.1, 1.0),
                     l1_shares: Sequence[float] = (0.0, 0.5, 1.0)) -> list[tuple[float, float, float | None]]:
    """(penalty, L1 share, mean R²) of each grid point, fitted without and scored on each fold in turn.

    Folds on which no R² exists are left out of the mean; it is None if there is no other.
    """
    sides = [(Moments.merged(f for f in folds if f is not held), held) for held in folds]
    points = []
    for penalty in penalties:
        for share in l1_shares:
            scores = [elastic_net(rest, penalty, share).r2(held) for rest, held in sides if rest.n]
            scores = [s for s in scores if s is not None]
            points.append((penalty, share, float(np.mean(scores)) if scores else None))
    return points


def best_point(points: Sequence[tuple[float, float, float | None]]) -> int:
    """Place of the first point with the largest R²."""
    return max(range(len(points)), key=lambda i: (points[i][2] is not None, points[i][2] or 0.0, -i))
