"""Small gradient-boosted trees that turn into Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TREES = 30
DEPTH = 2
RATE = 0.4
LEAST_WEIGHT = 1.0


@dataclass
class Node:
    """A leaf's value, or a test ``feature <= limit`` and what follows either way."""

    value: float = 0.0
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(x), self.value)
        return np.where(x[:, self.feature] <= self.limit, self.low.predict(x), self.high.predict(x))

    def expression(self, features: list[Column]) -> Column:
        if self.low is None:
            return F.lit(float(self.value))
        return F.when(features[self.feature] <= F.lit(float(self.limit)), self.low.expression(features)).otherwise(
            self.high.expression(features))


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int) -> Node:
    """A tree by the second-order gain of each split."""
    gain = lambda g, w: g * g / (w + LEAST_WEIGHT)
    g, w = gradient.sum(), weight.sum()
    best = (1e-6, -1, 0.0)
    for f in range(x.shape[1] if depth else 0):
        for limit in np.unique(x[:, f])[:-1]:
            low = x[:, f] <= limit
            gl, wl = gradient[low].sum(), weight[low].sum()
            better = gain(gl, wl) + gain(g - gl, w - wl) - gain(g, w)
            if better > best[0]:
                best = (better, f, float(limit))
    if best[1] < 0:
        return Node(value=RATE * g / (w + LEAST_WEIGHT))
    low = x[:, best[1]] <= best[2]
    return Node(feature=best[1], limit=best[2], low=_grow(x[low], gradient[low], weight[low], depth - 1),
                high=_grow(x[~low], gradient[~low], weight[~low], depth - 1))


def boost(x: np.ndarray, y: np.ndarray) -> list[Node]:
    """Trees whose summed values are the log-odds of ``y``."""
    trees, total = [], np.zeros(len(y))
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        trees.append(_grow(x, y - p, p * (1 - p), DEPTH))
        total += trees[-1].predict(x)
    return trees


def margin(trees: list[Node], x: np.ndarray) -> np.ndarray:
    return sum(t.predict(x) for t in trees)


def threshold(scores: np.ndarray, y: np.ndarray, precision: float) -> float:
    """The lowest score from which on at least ``precision`` of the rows are positive."""
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    last_of_tie = np.append(scores[order][1:] != scores[order][:-1], True)
    good = np.flatnonzero((right >= precision) & last_of_tie)
    return float(scores[order][good[-1]]) if len(good) else float("inf")
