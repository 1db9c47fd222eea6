"""Gradient-boosted trees with monotonic constraints, small enough to train on one machine.

Training works on binned features and keeps, for every tree, flat arrays of split features,
thresholds, children and leaf values, so scoring a batch of rows walks all trees at once in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 48


@dataclass(frozen=True)
class Trees:
    """All nodes of all trees in flat arrays. A leaf is its own child on both sides."""

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Score of each row of features; a row goes left where its value is at most the threshold."""
        if not len(self.roots):
            return np.full(len(x), self.base)
        node = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return self.base + self.value[node].sum(axis=1)


def train(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 80, depth: int = 3,
          rate: float = 0.15, penalty: float = 5.0, least_rows: int = 10) -> Trees:
    """Fit log-odds of ``y`` (0 or 1). ``monotone``: per feature 1 if the score may only rise with it, -1 only fall, 0 free.

    With no rows or one class only there is nothing to split, and every row scores the same.
    """
    share = min(max(float(y.mean()) if len(y) else 1.0, 1e-4), 1 - 1e-4)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots: list[int] = []
    if len(y) and 0 < y.mean() < 1:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(cut, c, side="left") for cut, c in zip(cuts, x.T)], axis=1)
        score = np.full(len(y), base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            grower = _Grower(binned, cuts, p - y, p * (1 - p), monotone, penalty, least_rows, rate, nodes)
            roots.append(grower.grow(np.arange(len(y)), depth, -np.inf, np.inf))
            score += grower.fitted
    flat = np.array(nodes, dtype=float).reshape(-1, 5)
    return Trees(base, depth, np.array(roots, dtype=int), flat[:, 0].astype(int), flat[:, 1],
                 flat[:, 2].astype(int), flat[:, 3].astype(int), flat[:, 4])


class _Grower:
    """Grows one tree; children of a constrained split are kept on their side of its midpoint."""

    def __init__(self, binned, cuts, gradient, hessian, monotone, penalty, least_rows, rate, nodes):
        self.binned, self.cuts, self.g, self.h = binned, cuts, gradient, hessian
        self.monotone, self.penalty, self.least, self.rate, self.nodes = monotone, penalty, least_rows, rate, nodes
        self.fitted = np.zeros(len(binned))

    def grow(self, rows: np.ndarray, depth: int, low: float, high: float) -> int:
        at = len(self.nodes)
        self.nodes.append([0, np.inf, at, at, 0.0])
        split = self._best_split(rows, low, high) if depth else None
        if split is None:
            value = self._value(self.g[rows].sum(), self.h[rows].sum(), low, high)
            self.nodes[at][4] = value * self.rate
            self.fitted[rows] = value * self.rate
            return at
        feature, bin_, left_value, right_value = split
        goes_left = self.binned[rows, feature] <= bin_
        middle, sign = (left_value + right_value) / 2, self.monotone[feature]
        left_range = (low, middle) if sign > 0 else (middle, high) if sign < 0 else (low, high)
        right_range = (middle, high) if sign > 0 else (low, middle) if sign < 0 else (low, high)
        left = self.grow(rows[goes_left], depth - 1, *left_range)
        right = self.grow(rows[~goes_left], depth - 1, *right_range)
        self.nodes[at][:4] = [feature, self.cuts[feature][bin_], left, right]
        return at

    def _value(self, g, h, low, high):
        return np.clip(-g / (h + self.penalty), low, high)

    def _best_split(self, rows, low, high):
        g, h, best, most = self.g[rows], self.h[rows], None, 1e-6
        whole = self._gain(g.sum(), h.sum(), self._value(g.sum(), h.sum(), low, high))
        for f, cut in enumerate(self.cuts):
            n, code = len(cut) + 1, self.binned[rows, f]
            sums = [np.cumsum(np.bincount(code, weights=w, minlength=n)) for w in (g, h, None)]
            (gl, hl, nl), (gt, ht, nt) = (s[:-1] for s in sums), (s[-1] for s in sums)
            left, right = self._value(gl, hl, low, high), self._value(gt - gl, ht - hl, low, high)
            gain = self._gain(gl, hl, left) + self._gain(gt - gl, ht - hl, right) - whole
            allowed = (nl >= self.least) & (nt - nl >= self.least) & (self.monotone[f] * (right - left) >= 0)
            if len(cut) and (gain := np.where(allowed, gain, 0)).max() > most:
                b = int(gain.argmax())
                most, best = float(gain[b]), (f, b, float(left[b]), float(right[b]))
        return best

    def _gain(self, g, h, value):
        """Loss that a leaf of this value takes away (twice the second-order estimate)."""
        return -(2 * g * value + (h + self.penalty) * value**2)
