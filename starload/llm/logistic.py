"""Logistic regression on a few columns of a bounded sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: float, ridge: float = 1e-3) -> list[float]:
    """Intercept and weights that give the probability of class 1.

    Rows are weighted so that class 1 has the share ``prior``, however the
    sample was drawn.  ``x`` may have one class only; the result is then the
    prior alone.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    if not len(y) or y.min() == y.max():
        return [float(np.log(prior / (1 - prior)))] + [0.0] * x.shape[1]
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    weight = np.where(y == 1, prior / y.mean(), (1 - prior) / (1 - y.mean())) / len(y)
    beta = np.zeros(z.shape[1])
    penalty = np.diag([0.0] + [ridge] * x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(z @ beta, -30, 30)))
        gradient = z.T @ (weight * (p - y)) + penalty @ beta
        curvature = (z * (weight * p * (1 - p))[:, None]).T @ z + penalty + 1e-9 * np.eye(len(beta))
        step = np.linalg.solve(curvature, gradient)
        beta -= step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    slopes = beta[1:] / scale
    return [float(beta[0] - slopes @ mean), *map(float, slopes)]


def logistic(z: Column) -> Column:
    return 1 / (1 + F.exp(-z))
