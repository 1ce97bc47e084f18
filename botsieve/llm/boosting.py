"""Small gradient-boosted trees for yes-or-no decisions on a few hundred thousand rows at most."""

from __future__ import annotations

import numpy as np

TREES, DEPTH, RATE, BINS = 60, 3, 0.3, 16


class BoostedTrees:
    """Trees of equal depth over thresholds of the features, fitted to the logistic loss."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.tests = [(k, c) for k in range(features.shape[1]) for c in np.unique(np.quantile(features[:, k], np.linspace(0, 1, BINS + 1)[:-1]))]
        passed = self.passes(features)
        self.start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        self.trees: list[tuple[np.ndarray, np.ndarray]] = []
        score = np.full(len(labels), self.start)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-score))
            pull, weight = labels - chance, chance * (1 - chance)
            splits, leaf = np.zeros(2**DEPTH - 1, np.int64), np.zeros(len(labels), np.int64)
            for depth in range(DEPTH):
                for node in range(2**depth):
                    own = leaf == node
                    yes, mass = pull[own] @ passed[own], weight[own] @ passed[own]
                    no, rest = pull[own].sum() - yes, weight[own].sum() - mass
                    splits[2**depth - 1 + node] = np.argmax(yes**2 / (mass + 1) + no**2 / (rest + 1))
                leaf = 2 * leaf + passed[np.arange(len(leaf)), splits[2**depth - 1 + leaf]].astype(np.int64)
            value = RATE * np.bincount(leaf, pull, 2**DEPTH) / (np.bincount(leaf, weight, 2**DEPTH) + 1)
            self.trees.append((splits, value))
            score += value[leaf]

    def passes(self, features: np.ndarray) -> np.ndarray:
        return np.stack([features[:, k] > c for k, c in self.tests], 1).astype(np.float64)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Probability of yes for each row."""
        passed, score, rows = self.passes(features), np.full(len(features), self.start), np.arange(len(features))
        for splits, value in self.trees:
            leaf = np.zeros(len(features), np.int64)
            for depth in range(DEPTH):
                leaf = 2 * leaf + passed[rows, splits[2**depth - 1 + leaf]].astype(np.int64)
            score += value[leaf]
        return 1 / (1 + np.exp(-score))
