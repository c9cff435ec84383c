"""Logistic regression for the few measures that a text's score is made of."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def _newton(sums: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int, ridge: float, steps: int) -> np.ndarray:
    """Weights by Newton's method; ``sums`` gives the slope and the curvature of all rows at some weights."""
    w = np.zeros(size)
    for _ in range(steps):
        slope, curvature = sums(w)
        step = np.linalg.solve(curvature + ridge * np.eye(size), slope - ridge * w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def _constant(size: int, label: float | None) -> np.ndarray:
    w = np.zeros(size)
    w[0] = 0.0 if label is None else 2.2 * (2 * label - 1)
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 40) -> np.ndarray:
    """Weights by Newton's method; the first column of ``x`` is 1.

    With rows of one label only, or none, all texts get the same probability:
    0.9 or 0.1 for the label that there is, else 0.5.
    """
    if not len(y) or y.min() == y.max():
        return _constant(x.shape[1], y[0] if len(y) else None)

    def sums(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = probability(x, w)
        return x.T @ (y - p), (x * (p * (1 - p))[:, None]).T @ x

    return _newton(sums, x.shape[1], ridge, steps)


def fit_logistic_rows(rows: DataFrame, measures: list[str], label: str, ridge: float = 0.1, steps: int = 40) -> np.ndarray:
    """The weights of :func:`fit_logistic` for any number of rows.

    Each step is one aggregation of ``rows``, which should be stored.
    """
    size = len(measures)
    n, ones = rows.agg(F.count(F.lit(1)), F.sum(label)).first()
    if not n or ones in (0, n):
        return _constant(size, ones / n if n else None)
    pairs = list(combinations_with_replacement(range(size), 2))

    def sums(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total = sum(F.col(m) * float(weight) for m, weight in zip(measures, w, strict=True))
        p = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), total))))
        slopes = [F.sum(F.col(m) * (F.col(label) - F.col("p"))) for m in measures]
        bends = [F.sum(F.col(measures[i]) * F.col(measures[j]) * F.col("p") * (1 - F.col("p"))) for i, j in pairs]
        found = rows.withColumn("p", p).agg(*slopes, *bends).first()
        curvature = np.zeros((size, size))
        for (i, j), bend in zip(pairs, found[size:], strict=True):
            curvature[i, j] = curvature[j, i] = bend
        return np.array(found[:size]), curvature

    return _newton(sums, size, ridge, steps)
