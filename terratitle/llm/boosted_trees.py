"""Histogram gradient-boosted trees for two classes, in numpy.

Features are binned at quantiles, so each level of a tree is chosen from one
histogram of gradients.  Trees are complete binary trees of fixed depth, kept in
flat arrays: a row walks from node ``i`` to ``2 i + 1`` or ``2 i + 2``, and all
rows take each step together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """``features`` and ``thresholds`` are (trees, inner nodes), ``leaves`` (trees, leaves)."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of a (rows, features) array."""
        margin, each = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (rows[each, features[node]] > thresholds[node])
            margin += leaves[node - inner]
        return 1 / (1 + np.exp(-margin))


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.15,
    ridge: float = 1.0,
) -> BoostedTrees:
    """Fit to labels 0 and 1 by Newton steps on the logistic loss.

    No rows give a model that answers one half; a single class gives its prior.
    """
    count, width = rows.shape
    prior = (labels.sum() + 1) / (count + 2)
    base, inner = float(np.log(prior / (1 - prior))), 2**depth - 1
    features = np.zeros((trees, inner), np.int64)
    thresholds, leaves = np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if not count:
        return BoostedTrees(base, features[:0], thresholds[:0], leaves[:0])
    edges = np.quantile(rows, np.arange(1, bins) / bins, axis=0, method="higher").T
    binned = np.stack([np.searchsorted(e, x, side="left") for e, x in zip(edges, rows.T, strict=True)], axis=1)
    cell = binned + np.arange(width) * bins
    margin = np.full(count, base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            at = ((node - first)[:, None] * (width * bins) + cell).ravel()
            g, h = (
                np.bincount(at, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2)
                for v in (slope, curve)
            )
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g**2 / (h + ridge) + (whole_g - g) ** 2 / (whole_h - h + ridge) - whole_g**2 / (whole_h + ridge))[:, :, :-1]
            best = gain.reshape(nodes, -1).argmax(axis=1)
            feature, cut = np.divmod(best, bins - 1)
            use = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-6
            features[t, first : first + nodes] = feature
            thresholds[t, first : first + nodes] = np.where(use, edges[feature, cut], np.inf)
            here = node - first
            node = 2 * node + 1 + (use[here] & (binned[np.arange(count), feature[here]] > cut[here]))
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        margin += leaves[t, leaf]
    return BoostedTrees(base, features, thresholds, leaves)
