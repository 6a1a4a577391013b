"""Gradient-boosted trees for small tables of weighted rows: binned features, logistic loss, numpy only."""

from __future__ import annotations

import numpy as np

#: Trees, their depth, the step between them, the penalty on leaf values, and bins per feature.
TREES, DEPTH, RATE, PENALTY, BINS = 40, 3, 0.2, 1.0, 32


class BoostedTrees:
    """Full binary trees; a row goes right where its feature is above the node's cut.

    ``weight`` is how often each row counts, once if not given.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None) -> None:
        weight = np.ones(len(y)) if weight is None else weight
        cuts = [self._cuts(column) for column in x.T]
        bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1)
        ones = (weight * y).sum()
        self.base = float(np.log((ones + 0.5) / (weight.sum() - ones + 0.5)))
        self.feature, self.cut, self.leaf = np.zeros((TREES, 2**DEPTH - 1), int), np.full((TREES, 2**DEPTH - 1), np.inf), np.zeros((TREES, 2**DEPTH))
        margin = np.full(len(y), self.base)
        for t in range(TREES):
            p = 1 / (1 + np.exp(-margin))
            slope, bend, node = weight * (y - p), weight * p * (1 - p), np.zeros(len(y), int)
            for level in range(DEPTH):
                for k in range(2**level):
                    at, here = 2**level - 1 + k, node == k
                    gain, f, b = self._split(bins[here], slope[here], bend[here])
                    if gain > 1e-6:
                        self.feature[t, at], self.cut[t, at] = f, cuts[f][b]
                node = 2 * node + (x[np.arange(len(x)), self.feature[t, 2**level - 1 + node]] > self.cut[t, 2**level - 1 + node])
            self.leaf[t] = RATE * np.bincount(node, slope, 2**DEPTH) / (np.bincount(node, bend, 2**DEPTH) + PENALTY)
            margin += self.leaf[t, node]

    @staticmethod
    def _cuts(column: np.ndarray) -> np.ndarray:
        """Between all values if they are few, else at quantiles."""
        values = np.unique(column)
        return values[:-1] if len(values) <= BINS else np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1]))

    @staticmethod
    def _split(bins: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[float, int, int]:
        """The best gain, its feature, and the last bin that goes left."""
        best, all_slope, all_bend = (0.0, 0, 0), slope.sum(), bend.sum()
        for f, column in enumerate(bins.T):
            s, h = np.bincount(column, slope, BINS).cumsum()[:-1], np.bincount(column, bend, BINS).cumsum()[:-1]
            gain = s**2 / (h + PENALTY) + (all_slope - s) ** 2 / (all_bend - h + PENALTY) - all_slope**2 / (all_bend + PENALTY)
            gain[column.max(initial=0):] = 0
            if gain.max() > best[0] + 1e-12:
                best = (float(gain.max()), f, int(gain.argmax()))
        return best

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Probability of each row."""
        margin, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), int)
            for level in range(DEPTH):
                at = 2**level - 1 + node
                node = 2 * node + (x[rows, feature[at]] > cut[at])
            margin += leaf[node]
        return 1 / (1 + np.exp(-margin))
