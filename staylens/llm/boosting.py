"""Gradient-boosted trees for a bounded table of numeric features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees of one depth, each an array of (feature, threshold) by node and of leaf values."""

    depth: int = 3
    rounds: int = 40
    rate: float = 0.3
    base: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray, max_bins: int = 32, smoothing: float = 1.0) -> BoostedTrees:
        """Fit log-odds of y (0 or 1) by Newton steps on histograms of the features."""
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, max_bins + 1)[1:-1])) for column in x.T]
        bins = [np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)]
        self.base = float(np.log((y.sum() + smoothing) / (len(y) - y.sum() + smoothing)))
        score = np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            slope, bend = p - y, p * (1 - p)
            inner = 2**self.depth - 1
            feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
            node = np.zeros(len(y), np.int64)
            for level in range(self.depth):
                first, width = 2**level - 1, 2**level
                best = np.full(width, 1e-9)
                for f, (e, b) in enumerate(zip(edges, bins, strict=True)):
                    if not len(e):
                        continue
                    cell = (node - first) * (len(e) + 1) + b
                    g, h = (
                        np.bincount(cell, w, width * (len(e) + 1)).reshape(width, -1).cumsum(axis=1) for w in (slope, bend)
                    )
                    total_g, total_h = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + smoothing) + (total_g - g) ** 2 / (total_h - h + smoothing)
                    gain = (gain - total_g**2 / (total_h + smoothing))[:, :-1]
                    cut = gain.argmax(axis=1)
                    top = gain[np.arange(width), cut]
                    better = np.flatnonzero(top > best)
                    best[better] = top[better]
                    feature[first + better], threshold[first + better] = f, e[cut[better]]
                node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
            leaf = node - inner
            g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, bend))
            value = -self.rate * g / (h + smoothing)
            self.trees.append((feature, threshold, value))
            score += value[leaf]
        return self

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in self.trees:
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            score += value[node - len(feature)]
        return 1 / (1 + np.exp(-score))
