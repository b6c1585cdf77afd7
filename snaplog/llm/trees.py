"""Gradient-boosted decision trees for two classes, over binned features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees: per tree the feature and highest left bin of each inner node, and the leaves."""

    edges: list[np.ndarray]
    features: np.ndarray
    splits: np.ndarray
    leaves: np.ndarray
    base: float

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(self.edges)], axis=1).astype(np.uint8)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        bins, rows = self.binned(x), np.arange(len(x))
        out = np.full(len(x), self.base)
        for features, splits, leaves in zip(self.features, self.splits, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + 1 + (bins[rows, features[node]] > splits[node])
            out += leaves[node - len(features)]
        return out


def fit_trees(x: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, smooth: float = 1.0) -> BoostedTrees:
    """Boost trees on the log loss of 0/1 labels, each on a random half of the rows."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    share = labels.mean()
    inner, width = (1 << depth) - 1, x.shape[1] * BINS
    model = BoostedTrees(edges, np.zeros((trees, inner), np.int64), np.zeros((trees, inner), np.int64), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    cells = model.binned(x).astype(np.int64) + np.arange(x.shape[1]) * BINS
    odds = np.full(len(x), model.base)
    draw = np.random.default_rng(0)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = labels - chance, chance * (1 - chance)
        node, half = np.zeros(len(x), np.int64), draw.permutation(len(x))[: -(-len(x) // 2)]
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            at = ((node[half] - first)[:, None] * width + cells[half]).ravel()
            sums = [np.bincount(at, np.repeat(v[half], x.shape[1]), count * width).reshape(count, x.shape[1], BINS) for v in (slope, curve)]
            left = [s.cumsum(axis=2) for s in sums]
            right = [s[:, :, -1:] - s for s in left]
            gain = left[0] ** 2 / (left[1] + smooth) + right[0] ** 2 / (right[1] + smooth)
            best = gain.reshape(count, -1).argmax(axis=1)
            model.features[t, first : first + count], model.splits[t, first : first + count] = best // BINS, best % BINS
            feature = model.features[t, node]
            node = 2 * node + 1 + (cells[np.arange(len(x)), feature] - feature * BINS > model.splits[t, node])
        node -= inner
        sums = [np.bincount(node[half], v[half], inner + 1) for v in (slope, curve)]
        model.leaves[t] = rate * sums[0] / (sums[1] + smooth)
        odds += model.leaves[t, node]
    return model
