"""Gradient-boosted decision trees on numpy arrays, with monotonic constraints.

Training reads a bounded matrix on one machine. The fitted trees are flattened
into node arrays that score whole batches at once inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All nodes of all trees in flat arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, matrix: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row."""
        out = np.empty(len(matrix))
        for first in range(0, len(matrix), 4096):
            rows = matrix[first : first + 4096]
            node = np.repeat(self.roots[None, :], len(rows), axis=0)
            at = np.arange(len(rows))[:, None]
            for _ in range(self.depth):
                node = self.left[node] + (rows[at, self.feature[node]] > self.threshold[node])
            out[first : first + 4096] = self.base + self.value[node].sum(axis=1)
        return 1 / (1 + np.exp(-out))


def fit_trees(
    matrix: np.ndarray,
    target: np.ndarray,
    monotone: dict[int, int] | None = None,
    rounds: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    bins: int = 64,
    penalty: float = 1.0,
    least_rows: int = 5,
) -> Trees:
    """Boost ``rounds`` trees on the logistic loss.

    ``monotone`` maps a feature's index to 1 (the score never falls as the
    feature grows) or -1 (it never rises). A target with one class, or no rows,
    gives a constant score.
    """
    matrix, target = np.asarray(matrix, dtype=np.float64), np.asarray(target, dtype=np.float64)
    monotone = monotone or {}
    width = matrix.shape[1]
    share = (target.sum() + 0.5) / (len(target) + 1)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if len(target) and 0 < target.sum() < len(target):
        cuts = [np.unique(np.quantile(matrix[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
        codes = np.stack([np.searchsorted(cuts[f], matrix[:, f], side="left") for f in range(width)], axis=1)
        flat = codes + np.arange(width) * bins
        margin = np.full(len(target), base)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-margin))
            slope, curve = target - p, np.maximum(p * (1 - p), 1e-9)
            roots.append(len(nodes))
            nodes.append([])
            open_nodes = [(roots[-1], np.arange(len(target)), -np.inf, np.inf)]
            for level in range(depth + 1):
                below = []
                for node, rows, low, high in open_nodes:
                    split = level < depth and _best_split(flat[rows], slope[rows], curve[rows], width, bins, monotone, penalty, least_rows, low, high)
                    if not split:
                        step = rate * float(np.clip(slope[rows].sum() / (curve[rows].sum() + penalty), low, high))
                        nodes[node] = [0, np.inf, node, step]
                        margin[rows] += step
                        continue
                    f, cut, middle = split
                    right = codes[rows, f] > cut
                    nodes[node] = [f, cuts[f][cut], len(nodes), 0.0]
                    sign = monotone.get(f, 0)
                    below.append((len(nodes), rows[~right], middle if sign < 0 else low, middle if sign > 0 else high))
                    below.append((len(nodes) + 1, rows[right], middle if sign > 0 else low, middle if sign < 0 else high))
                    nodes += [[], []]
                open_nodes = below
    table = np.array(nodes, dtype=np.float64).reshape(-1, 4)
    return Trees(
        table[:, 0].astype(np.int64), table[:, 1], table[:, 2].astype(np.int64), table[:, 3], np.array(roots, dtype=np.int64), depth, base
    )


def _best_split(flat, slope, curve, width, bins, monotone, penalty, least_rows, low, high):
    """``(feature, bin, midpoint of the two child values)`` of the best allowed split, or None."""
    each = flat.ravel()
    g, h, n = (
        np.bincount(each, w, width * bins).reshape(width, bins).cumsum(axis=1)
        for w in (np.repeat(slope, width), np.repeat(curve, width), None)
    )
    total_g, total_h, total_n = g[:, -1:], h[:, -1:], n[:, -1:]
    left = np.clip(g / (h + penalty), low, high)
    right = np.clip((total_g - g) / (total_h - h + penalty), low, high)

    def gain(value, grad, curvature):
        return 2 * value * grad - value**2 * (curvature + penalty)

    whole = np.clip(total_g / (total_h + penalty), low, high)
    better = gain(left, g, h) + gain(right, total_g - g, total_h - h) - gain(whole, total_g, total_h)
    better[(n < least_rows) | (total_n - n < least_rows)] = -np.inf
    for f, sign in monotone.items():
        better[f, (right[f] - left[f]) * sign < 0] = -np.inf
    f, cut = divmod(int(np.argmax(better)), bins)
    if not better[f, cut] > 1e-9:
        return None
    return f, cut, float(left[f, cut] + right[f, cut]) / 2
