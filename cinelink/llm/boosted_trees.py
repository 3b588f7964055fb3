"""Gradient-boosted trees on histograms, for binary labels; small enough to train in one process."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth as arrays: a row per tree, nodes in breadth-first order."""

    base: float
    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row; all trees are walked at once, a level at a time."""
        node = np.zeros((len(rows), len(self.features)), np.int64)
        tree = np.arange(len(self.features))
        for _ in range((self.features.shape[1] + 1).bit_length() - 1):
            value = np.take_along_axis(rows, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (value > self.limits[tree, node])
        return sigmoid(self.base + self.values[tree, node - self.features.shape[1]].sum(axis=1))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, weight: float = 1.0) -> BoostedTrees:
    """Fit trees to the logistic loss; each level splits all its nodes from one histogram of the gradients.

    Without rows, or with one label only, the model gives the share of label 1 (a half without rows).
    """
    count, width = rows.shape
    share = (labels.sum() + 0.5) / (count + 1)
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T if count else np.zeros((width, bins - 1))
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)], axis=1) if count else np.zeros((0, width), np.int64)
    model = BoostedTrees(float(np.log(share / (1 - share))), np.zeros((trees, 2**depth - 1), np.int64), np.full((trees, 2**depth - 1), np.inf), np.zeros((trees, 2**depth)))
    if not 0 < labels.sum() < count:
        return model
    score = np.full(count, model.base)
    for tree in range(trees):
        chance = sigmoid(score)
        gradient, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            cell = (((node - first) * width)[:, None] + np.arange(width)) * bins + binned
            sums = [np.bincount(cell.ravel(), np.repeat(x, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2) for x in (gradient, curve)]
            left, right = sums, [s[:, :, -1:] - s for s in sums]
            gain = sum(g**2 / (h + weight) for g, h in (left, right)) - sums[0][:, :, -1:] ** 2 / (sums[1][:, :, -1:] + weight)
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            feature, cut = best // (bins - 1), best % (bins - 1)
            model.features[tree, first : first + nodes] = feature
            model.limits[tree, first : first + nodes] = edges[feature, cut]
            own = node - first
            node = 2 * node + 1 + (binned[np.arange(count), feature[own]] > cut[own])
        leaf = node - (2**depth - 1)
        model.values[tree] = rate * np.bincount(leaf, gradient, 2**depth) / (np.bincount(leaf, curve, 2**depth) + weight)
        score += model.values[tree][leaf]
    return model
