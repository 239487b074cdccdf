"""Gradient-boosted trees for small tables, in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEVELS = 3


@dataclass
class BoostedTrees:
    """Trees of LEVELS levels, each level splitting all its rows by one feature and threshold."""

    start: float
    features: np.ndarray  # trees x levels
    thresholds: np.ndarray  # trees x levels
    leaves: np.ndarray  # trees x 2**levels

    def probability(self, x: np.ndarray) -> np.ndarray:
        above = x[:, self.features] > self.thresholds
        leaf = above @ (1 << np.arange(LEVELS))
        return 1 / (1 + np.exp(-(self.start + self.leaves[np.arange(len(self.leaves)), leaf].sum(axis=1))))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, rate: float = 0.3, penalty: float = 1.0) -> BoostedTrees:
    """Boosts the logistic loss; every level takes the split with the largest gain over all its nodes."""
    start = float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
    score, features, thresholds, leaves = np.full(len(y), start), [], [], []
    cuts = [(f, t) for f in range(x.shape[1]) for t in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17)[:-1], method="lower"))]
    above = np.stack([x[:, f] > t for f, t in cuts], axis=1)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve, leaf, used = y - p, p * (1 - p), np.zeros(len(y), dtype=np.int64), []
        for level in range(LEVELS):
            gain = np.zeros(len(cuts))
            for node in range(1 << level):
                rows = leaf == node
                s, c, part = slope[rows], curve[rows], above[rows]
                s_up, c_up = s @ part, c @ part
                gain += s_up**2 / (c_up + penalty) + (s.sum() - s_up) ** 2 / (c.sum() - c_up + penalty)
            best = int(gain.argmax())
            used.append(cuts[best])
            leaf += above[:, best].astype(np.int64) << level
        n = 1 << LEVELS
        values = rate * np.bincount(leaf, slope, n) / (np.bincount(leaf, curve, n) + penalty)
        score += values[leaf]
        features.append([f for f, _ in used])
        thresholds.append([t for _, t in used])
        leaves.append(values)
    return BoostedTrees(start, np.array(features), np.array(thresholds), np.array(leaves))
