"""Gradient-boosted trees for a few classes, over binned features, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: split features and cuts, and leaf values.

    Arrays are indexed by round, class and node; a row goes right if its
    feature is above the cut.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    start: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of each class for each row."""
        out = np.tile(self.start, (len(x), 1))
        rows, inner = np.arange(len(x)), self.features.shape[2]
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            for c in range(len(features)):
                at = np.zeros(len(x), np.int64)
                for _ in range(inner.bit_length()):
                    at = 2 * at + 1 + (x[rows, features[c][at]] > cuts[c][at])
                out[:, c] += leaves[c][at - inner]
        return out


def _tree(binned: np.ndarray, flags: np.ndarray, grad: np.ndarray, hess: np.ndarray, depth: int, rate: float):
    """Grow one tree; the binned features come first, then the ones that are 0 or 1."""
    n, width = binned.shape
    feature, cut = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, BINS, np.int64)
    at, offsets, rows = np.zeros(n, np.int64), np.arange(width) * BINS, np.arange(n)
    for level in range(depth):
        first, nodes = 2**level - 1, 2**level
        cell = ((at - first)[:, None] * (width * BINS) + offsets + binned).ravel()
        own = (at - first == np.arange(nodes)[:, None]).astype(np.float32)
        sums = []
        for v in (grad, hess):
            below = np.bincount(cell, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2)
            whole = below[:, :1, -1]
            sums.append((np.concatenate([below.reshape(nodes, -1), whole - (own * v.astype(np.float32)) @ flags], 1), whole))
        (g, all_g), (h, all_h) = sums
        h = np.clip(h, 0, all_h)
        gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
        best = gain.argmax(1)
        flag = best >= width * BINS
        feature[first : first + nodes] = np.where(flag, best - width * BINS + width, best // BINS)
        useful = gain[np.arange(nodes), best] > 1e-3
        cut[first : first + nodes] = np.where(useful, np.where(flag, 0, best % BINS), BINS)
        chosen = feature[at]
        value = np.where(chosen < width, binned[rows, np.minimum(chosen, width - 1)], flags[rows, np.maximum(chosen - width, 0)])
        at = 2 * at + 1 + (value > cut[at])
    leaf = at - (2**depth - 1)
    g, h = (np.bincount(leaf, v, 2**depth) for v in (grad, hess))
    return feature, cut, rate * g / (h + 1), leaf


def fit_trees(x: np.ndarray, numbers: int, y: np.ndarray, classes: int, rounds: int = 25, depth: int = 4, rate: float = 0.3) -> BoostedTrees:
    """Boost softmax log-odds; ``y`` holds class numbers from 0.

    The first ``numbers`` features are numbers, all others are 0 or 1.
    """
    edges = np.quantile(x[:, :numbers], np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower")
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(numbers)], 1)
    flags = np.ascontiguousarray(x[:, numbers:], np.float32)
    cuts = np.full((BINS + 1, x.shape[1]), np.inf)
    cuts[: BINS - 1, :numbers] = edges
    cuts[0, numbers:] = 0.5
    truth = np.eye(classes)[y]
    start = np.log(truth.mean(0) + 1e-6)
    odds, grown = np.tile(start, (len(x), 1)), []
    for _ in range(rounds):
        p = np.exp(odds - odds.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        trees = []
        for c in range(classes):
            feature, cut, leaves, leaf = _tree(binned, flags, truth[:, c] - p[:, c], p[:, c] * (1 - p[:, c]), depth, rate)
            odds[:, c] += leaves[leaf]
            trees.append((feature, cuts[cut, feature], leaves))
        grown.append([np.stack(part) for part in zip(*trees)])
    features, limits, leaves = (np.stack(part) for part in zip(*grown))
    return BoostedTrees(features, limits, leaves, start)
