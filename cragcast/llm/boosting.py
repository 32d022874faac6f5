"""Histogram gradient-boosted trees for binary labels, kept as flat arrays.

Every tree is complete, so the children of node i are 2i + 1 and 2i + 2 and all
rows descend all trees with a few numpy look-ups per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    base: float
    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; greater values go right
    value: np.ndarray      # trees x leaves

    def probability(self, rows: np.ndarray) -> np.ndarray:
        margin = np.full(len(rows), self.base)
        inner = self.feature.shape[1]
        each = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            margin += value[node - inner]
        return 1 / (1 + np.exp(-margin))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
              rate: float = 0.2, ridge: float = 5.0) -> TreeEnsemble:
    """Fit by Newton boosting on the logistic loss; no rows give even odds."""
    inner = 2 ** depth - 1
    positive = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(positive / (1 - positive)))
    if not len(rows):
        return TreeEnsemble(base, *(np.zeros((0, n)) for n in (inner, inner, inner + 1)))
    columns = rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, j], rows[:, j]) for j in range(columns)], axis=1)
    cells = binned + np.arange(columns) * bins
    margin, grown = np.full(len(rows), base), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, weight = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (columns * bins) + cells).ravel()
            slopes, weights = (np.bincount(at, np.repeat(x, columns), width * columns * bins)
                               .reshape(width, columns, bins) for x in (slope, weight))
            left_s, left_w = slopes.cumsum(2)[:, :, :-1], weights.cumsum(2)[:, :, :-1]
            all_s, all_w = slopes.sum(2, keepdims=True), weights.sum(2, keepdims=True)
            gain = (left_s ** 2 / (left_w + ridge) + (all_s - left_s) ** 2 / (all_w - left_w + ridge)
                    - all_s ** 2 / (all_w + ridge)).reshape(width, -1)
            best = gain.argmax(1)
            split = gain[np.arange(width), best] > 1e-9
            column, cut = best // (bins - 1), best % (bins - 1)
            feature[first:first + width] = column
            threshold[first:first + width] = np.where(split, edges[cut, column], np.inf)
            own = node
            node = 2 * own + 1 + (rows[np.arange(len(rows)), feature[own]] > threshold[own])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + ridge)
        margin += value[leaf]
        grown.append((feature, threshold, value))
    return TreeEnsemble(base, *(np.stack(part) for part in zip(*grown)))
