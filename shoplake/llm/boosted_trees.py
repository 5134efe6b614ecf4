"""Gradient-boosted decision trees for yes-or-no questions, small enough to train in seconds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES, DEPTH, CUTS, RATE, LEAF_WEIGHT = 60, 4, 24, 0.2, 5.0


@dataclass
class BoostedTrees:
    """Complete trees: node n asks whether ``feature[n] > cut[n]`` and leads to 2n + 1 or 2n + 2."""

    features: np.ndarray  # (trees, inner nodes)
    cuts: np.ndarray
    leaves: np.ndarray  # (trees, leaves)
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.features))
        at = np.zeros((len(x), len(trees)), np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            at = 2 * at + 1 + (x[rows, self.features[trees, at]] > self.cuts[trees, at])
        return self.start + self.leaves[trees, at - (2**DEPTH - 1)].sum(axis=1)


def fit(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Newton boosting on the log loss, with splits at quantiles of each feature."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 2)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1)
    width = CUTS + 1
    cells = binned + np.arange(x.shape[1]) * width
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    score = np.full(len(y), start)
    model = BoostedTrees(np.zeros((TREES, 2**DEPTH - 1), np.int64), np.full((TREES, 2**DEPTH - 1), np.inf), np.zeros((TREES, 2**DEPTH)), start)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        at = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            for node in range(2**level - 1, 2 ** (level + 1) - 1):
                rows = np.flatnonzero(at == node)
                if len(rows) >= 10:
                    flat = cells[rows].ravel()
                    g, h = (np.bincount(flat, np.repeat(v[rows], x.shape[1]), x.shape[1] * width).reshape(-1, width).cumsum(axis=1) for v in (slope, curve))
                    gain = g**2 / (h + LEAF_WEIGHT) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + LEAF_WEIGHT)
                    feature, cut = np.unravel_index(gain[:, :-1].argmax(), (x.shape[1], width - 1))
                    if cut < len(cuts[feature]):
                        model.features[tree, node], model.cuts[tree, node] = feature, cuts[feature][cut]
            at = 2 * at + 1 + (x[np.arange(len(y)), model.features[tree, at]] > model.cuts[tree, at])
        leaf = at - (2**DEPTH - 1)
        g, h = (np.bincount(leaf, v, 2**DEPTH) for v in (slope, curve))
        model.leaves[tree] = RATE * g / (h + LEAF_WEIGHT)
        score += model.leaves[tree][leaf]
    return model
