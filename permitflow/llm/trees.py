"""Gradient-boosted decision trees for two classes."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of fixed depth, stored as complete binary trees."""

    depth: int = 4
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, cut, leaf in self.trees:
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            out += leaf[at - (2**self.depth - 1)]
        return out

    def fit(self, x: np.ndarray, y: np.ndarray, trees: int = 40, rate: float = 0.3, bins: int = 16, least: float = 5.0) -> BoostedTrees:
        """Each tree follows the gradient of the log loss; splits are sought at quantiles."""
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], 1)
        share = np.clip(y.mean(), 0.01, 0.99)
        self.start, inner = float(np.log(share / (1 - share))), 2**self.depth - 1
        score = np.full(len(x), self.start)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, weight = y - p, p * (1 - p)
            feature, cut, at = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(x), int)
            for level in range(self.depth):
                first, nodes = 2**level - 1, 2**level
                best = np.full(nodes, 1e-6)
                for k, edges in enumerate(cuts):
                    key = (at - first) * (bins + 1) + binned[:, k]
                    g = np.bincount(key, slope, nodes * (bins + 1)).reshape(nodes, -1).cumsum(1)
                    h = np.bincount(key, weight, nodes * (bins + 1)).reshape(nodes, -1).cumsum(1)
                    gain = lambda a, b: a**2 / (b + 1)
                    better = gain(g, h) + gain(g[:, -1:] - g, h[:, -1:] - h) - gain(g[:, -1:], h[:, -1:])
                    better = np.where((h > least / 4) & (h[:, -1:] - h > least / 4), better, 0)[:, :len(edges)]
                    pick = better.argmax(1)
                    win = better[np.arange(nodes), pick] > best
                    best[win] = better[np.arange(nodes), pick][win]
                    feature[first:first + nodes][win] = k
                    cut[first:first + nodes][win] = edges[pick[win]]
                at = 2 * at + 1 + (x[np.arange(len(x)), feature[at]] > cut[at])
            leaf_of = at - inner
            leaf = rate * np.bincount(leaf_of, slope, inner + 1) / (np.bincount(leaf_of, weight, inner + 1) + 1)
            self.trees.append((feature, cut, leaf))
            score += leaf[leaf_of]
        return self
