"""Small gradient-boosted trees for yes/no decisions, fitted on a bounded sample and applied anywhere."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of fixed depth, each fitted to what the trees before it still get wrong."""

    def __init__(self, rounds: int = 30, depth: int = 3, rate: float = 0.3, cuts: int = 16):
        self.rounds, self.depth, self.rate, self.cuts = rounds, depth, rate, cuts
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.start = 0.0

    def fit(self, rows: np.ndarray, truth: np.ndarray) -> BoostedTrees:
        share = np.clip(truth.mean(), 0.01, 0.99)
        self.start = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.cuts + 1)[:-1])) for column in rows.T]
        total = np.full(len(rows), self.start)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-total))
            tree = self._grow(rows, truth - chance, chance * (1 - chance), cuts)
            self.trees.append(tree)
            total += self._values(tree, rows)
        return self

    def _grow(self, rows, error, curve, cuts):
        """Best splits level by level; node ``k`` has the children ``2k`` and ``2k + 1``."""
        inner = 1 << self.depth
        feature, cut, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.ones(len(rows), np.int64)
        for k in range(1, inner):
            own = np.flatnonzero(node == k)
            best = 1e-6
            whole = error[own].sum() ** 2 / (curve[own].sum() + 1)
            for f, values in enumerate(cuts):
                right = rows[own, f][:, None] > values
                e, c = error[own] @ right, curve[own] @ right
                gain = e ** 2 / (c + 1) + (error[own].sum() - e) ** 2 / (curve[own].sum() - c + 1) - whole
                if gain.max(initial=0) > best:
                    best, feature[k], cut[k] = gain.max(), f, values[gain.argmax()]
            node[own] = 2 * k + (rows[own, feature[k]] > cut[k])
        leaves = np.bincount(node, error, 2 * inner) / (np.bincount(node, curve, 2 * inner) + 1)
        return feature, cut, self.rate * leaves

    def _values(self, tree, rows):
        feature, cut, leaves = tree
        node = np.ones(len(rows), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (rows[np.arange(len(rows)), feature[node]] > cut[node])
        return leaves[node]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Probability of yes for each row."""
        total = self.start + sum((self._values(tree, rows) for tree in self.trees), np.zeros(len(rows)))
        return 1 / (1 + np.exp(-total))
