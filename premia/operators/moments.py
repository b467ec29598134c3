"""Linear models from sums of products, so that one pass over the data serves any number of fits.

The sums of a group of rows (a fold, a batch) hold all that a linear fit needs, and they add and subtract: leaving a
fold out, or training on a grown table, takes no further pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Sums over some rows of z * z', where z is (1, features, label), each less its value in ``around``."""

    around: np.ndarray
    sums: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.around, self.sums + other.sums)

    def __sub__(self, other: Moments) -> Moments:
        return Moments(self.around, self.sums - other.sums)

    @property
    def rows(self) -> int:
        return int(round(self.sums[0, 0]))

    @property
    def mean(self) -> np.ndarray:
        return self.around + self.sums[0, 1:] / self.sums[0, 0]

    @property
    def covariance(self) -> np.ndarray:
        """Divided by the number of rows."""
        m = self.sums[0, 1:] / self.sums[0, 0]
        return self.sums[1:, 1:] / self.sums[0, 0] - np.outer(m, m)

    def squared_error(self, fit: LinearFit) -> float:
        """Sum over the rows of (label - prediction) squared."""
        w = fit.weights / fit.scale
        v = np.concatenate([[self.around[-1] - fit.intercept - w @ (self.around[:-1] - fit.mean)], -w, [1.0]])
        return max(float(v @ self.sums @ v), 0.0)


def add_up(parts: list[Moments]) -> Moments:
    return Moments(parts[0].around, np.sum([p.sums for p in parts], axis=0))


def moments(df: DataFrame, features: list[str], label: str, by: list[str] = (), around: np.ndarray | None = None) -> dict[tuple, Moments]:
    """Group -> moments, in one aggregate pass; rows with a null in any of the columns are left out.

    Values are taken relative to ``around``, by default those of one row, which keeps the sums exact where means are
    large.  The driver gets one row of sums for each group.
    """
    cols = [*features, label]
    whole = df.dropna(subset=cols)
    if around is None:
        row = whole.select(*[F.col(c).cast("double") for c in cols]).first()
        around = np.array(row if row else [0.0] * len(cols))
    z = [F.lit(1.0), *[F.col(c).cast("double") - F.lit(float(a)) for c, a in zip(cols, around)]]
    cells = [(i, j) for i in range(len(z)) for j in range(i, len(z))]
    sums = whole.groupBy(*by).agg(*[F.sum(z[i] * z[j]).alias(f"s{i}_{j}") for i, j in cells])
    out = {}
    for row in sums.collect():
        if row["s0_0"]:
            matrix = np.zeros((len(z), len(z)))
            for i, j in cells:
                matrix[i, j] = matrix[j, i] = row[f"s{i}_{j}"]
            out[tuple(row[c] for c in by)] = Moments(around, matrix)
    return out


@dataclass
class LinearFit:
    """Weights of scaled features, with the mean and scale of each."""

    features: list[str]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    intercept: float

    def unscaled(self) -> dict[str, float]:
        """Term -> weight for features as they are."""
        w = self.weights / self.scale
        return {"intercept": float(self.intercept - w @ self.mean), **{f: float(x) for f, x in zip(self.features, w)}}

    def terms(self) -> list[tuple[str, float, float, float]]:
        """(term, weight, mean, scale) of each feature and the intercept."""
        return [("intercept", float(self.intercept), 0.0, 1.0)] + [
            (f, float(w), float(m), float(s)) for f, w, m, s in zip(self.features, self.weights, self.mean, self.scale)]

    def prediction(self) -> Column:
        total = F.lit(self.unscaled()["intercept"])
        for f, w in zip(self.features, self.weights / self.scale):
            total = total + F.lit(float(w)) * F.col(f).cast("double")
        return total


def fit_linear(m: Moments, features: list[str], kind: str, alpha: float = 1.0) -> LinearFit:
    """The optimum on features scaled to mean 0 and deviation 1 (by n; a constant one keeps scale 1).

    linear_regression: least squares, the shortest solution if there are several.  ridge: SSE + alpha * sum of
    w squared.  lasso: SSE / (2n) + alpha * sum of abs(w).  The intercept has no penalty.
    """
    covariance = m.covariance
    deviation = np.sqrt(np.maximum(np.diag(covariance)[:-1], 0))
    constant = deviation <= 1e-9 * np.maximum(np.abs(m.mean[:-1]), 1e-9)
    scale = np.where(constant, 1.0, deviation)
    gram, target = covariance[:-1, :-1] / np.outer(scale, scale), covariance[:-1, -1] / scale
    gram[constant], gram[:, constant], target[constant] = 0.0, 0.0, 0.0
    if kind == "linear_regression":
        weights = np.linalg.lstsq(gram, target, rcond=1e-12)[0]
    elif kind == "ridge":
        weights = np.linalg.lstsq(gram + np.eye(len(gram)) * alpha / m.rows, target, rcond=None)[0]
    elif kind == "lasso":
        weights = _lasso(gram, target, alpha)
    else:
        raise ValueError(f"{kind} is not a linear kind")
    return LinearFit(list(features), m.mean[:-1], scale, weights, float(m.mean[-1]))


def _lasso(gram: np.ndarray, target: np.ndarray, alpha: float, passes: int = 100_000) -> np.ndarray:
    """Coordinate descent: each weight in turn is set to its optimum, given the others, until none moves."""
    w = np.zeros(len(target))
    for _ in range(passes):
        moved = 0.0
        for j in np.flatnonzero(np.diag(gram) > 0):
            pull = target[j] - gram[j] @ w + gram[j, j] * w[j]
            best = np.sign(pull) * max(abs(pull) - alpha, 0.0) / gram[j, j]
            moved, w[j] = max(moved, abs(best - w[j])), best
        if moved <= 1e-12 * max(1.0, np.abs(w).max()):
            return w
    raise ArithmeticError("the lasso weights did not settle")
