"""Gradient-boosted trees for two classes on a bounded table of numbers."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Log-odds as a sum of symmetric trees: all nodes of a level share one split."""

    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        for features, cuts, leaves in self.trees:
            total += leaves[(rows[:, features] > cuts) @ (1 << np.arange(len(cuts)))]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4,
              rate: float = 0.3, bins: int = 24, shrink: float = 1.0) -> BoostedTrees:
    """Fit by Newton steps on the logistic loss, with splits at quantiles."""
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T)], 1)
    width = bins + 1
    total = np.full(len(rows), model.start)
    for _ in range(trees):
        odds = 1 / (1 + np.exp(-total))
        slope, curve = labels - odds, odds * (1 - odds)
        leaf, chosen = np.zeros(len(rows), int), []
        for level in range(depth):
            gains = np.zeros((rows.shape[1], width))
            for f in range(rows.shape[1]):
                cell, size = leaf * width + binned[:, f], width << level
                g = np.bincount(cell, slope, size).reshape(-1, width).cumsum(1)
                h = np.bincount(cell, curve, size).reshape(-1, width).cumsum(1)
                up_g, up_h = g[:, -1:] - g, h[:, -1:] - h
                gains[f] = (g ** 2 / (h + shrink) + up_g ** 2 / (up_h + shrink)).sum(0)
                gains[f, len(cuts[f]):] = -1
            f, b = np.unravel_index(gains.argmax(), gains.shape)
            chosen.append((f, cuts[f][b]))
            leaf += (binned[:, f] > b).astype(int) << level
        sums = (np.bincount(leaf, x, 1 << depth) for x in (slope, curve))
        values = rate * next(sums) / (next(sums) + shrink)
        total += values[leaf]
        model.trees.append((np.array([f for f, _ in chosen]), np.array([c for _, c in chosen]), values))
    return model
