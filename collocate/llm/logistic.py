"""Logistic regression on a bounded sample of rows, by Newton's method."""

from __future__ import annotations

from itertools import chain

import numpy as np


def fit(features: np.ndarray, targets: np.ndarray, penalty: float = 1.0, counts: np.ndarray | float = 1.0,
        rounds: int = 25) -> np.ndarray:
    """Weights, the intercept last, for targets between 0 and 1; ``counts`` says how often each row stands.

    The penalty is on squared weights; the intercept is free but for a trace that keeps it finite
    when all targets are equal. Without rows, all weights are zero.
    """
    x = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curvature, x.T @ (counts * (targets - p)) - ridge * weights)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-5:
            break
    return weights


def fit_sets(sets: list[list[int]], size: int, targets: np.ndarray, penalty: float = 1.0, counts: np.ndarray | float = 1.0,
             rounds: int = 50) -> np.ndarray:
    """Like ``fit``, for many features that are 0 or 1: each row lists those of the ``size`` that it has.

    Memory grows with the listed features only; each step is solved by conjugate gradients.
    """
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    row, feature = np.repeat(np.arange(len(sets)), lengths), np.fromiter(chain.from_iterable(sets), np.int64, lengths.sum())

    def by_row(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights[feature], len(sets)) + weights[-1]

    def by_feature(values: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(feature, values[row], size), values.sum())

    ridge = np.full(size + 1, penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(size + 1)
    for _ in range(rounds if sets else 0):
        p = 1 / (1 + np.exp(-np.clip(by_row(weights), -30, 30)))
        curvature = counts * p * (1 - p)
        scale = by_feature(curvature) + ridge
        left = by_feature(counts * (targets - p)) - ridge * weights
        step, close = np.zeros(size + 1), 1e-8 * (left @ (left / scale))
        along = left / scale
        slope = left @ along
        for _ in range(200):
            if slope <= close:
                break
            bent = by_feature(curvature * by_row(along)) + ridge * along
            part = slope / (along @ bent)
            step += part * along
            left = left - part * bent
            before, slope = slope, left @ (left / scale)
            along = left / scale + slope / before * along
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights
