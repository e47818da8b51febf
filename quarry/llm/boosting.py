"""Gradient-boosted trees for small tables of document statistics.

Training sees a bounded sample and runs in memory.  The fitted trees are flat
node arrays, so scoring a batch is a few array look-ups for each tree level.
Chosen features can be held monotonic: a larger value then never raises (-1)
or never lowers (+1) the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All trees' nodes in one set of arrays; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def margin(self, table: np.ndarray) -> np.ndarray:
        """Log odds of the positive class for each row."""
        total = np.full(len(table), self.base)
        rows = np.arange(len(table))
        for root in self.roots:
            node = np.full(len(table), root)
            for _ in range(self.depth):
                low = table[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return total

    def score(self, table: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row."""
        return 1 / (1 + np.exp(-self.margin(table)))


def fit_trees(
    table: np.ndarray,
    labels: np.ndarray,
    monotonic: list[int],
    trees: int = 40,
    depth: int = 3,
    rate: float = 0.3,
    bins: int = 64,
    least: int = 10,
    damping: float = 1.0,
) -> Trees:
    """Fit logistic boosting on histograms of the features.

    ``monotonic`` has -1, 0 or +1 for each column.  Without both classes in
    ``labels`` there is nothing to split, and every row gets the base rate.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in table.T] if len(table) else [np.zeros(0)] * table.shape[1]
    binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, table.T)]) if len(table) else table.astype(int)
    rate_of_ones = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    total = np.full(len(labels), base)
    nodes: list[list[float]] = []  # feature, threshold, left, right, value

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = slope[rows].sum(), weight[rows].sum()
        here = len(nodes)
        nodes.append([0, 0.0, here, here, rate * float(np.clip(g / (h + damping), low, high))])
        best = (1e-6, 0, 0, 0.0)
        for k, edge in enumerate(edges if level < depth else []):
            gl = np.cumsum(np.bincount(binned[rows, k], slope[rows], len(edge) + 1))[:-1]
            hl = np.cumsum(np.bincount(binned[rows, k], weight[rows], len(edge) + 1))[:-1]
            nl = np.cumsum(np.bincount(binned[rows, k], minlength=len(edge) + 1))[:-1]
            wl, wr = np.clip(gl / (hl + damping), low, high), np.clip((g - gl) / (h - hl + damping), low, high)
            gain = gl**2 / (hl + damping) + (g - gl) ** 2 / (h - hl + damping) - g**2 / (h + damping)
            gain[(nl < least) | (len(rows) - nl < least) | (monotonic[k] * (wr - wl) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                cut = int(gain.argmax())
                best = (float(gain[cut]), k, cut, float(wl[cut] + wr[cut]) / 2)
        if best[0] > 1e-6:
            _, k, cut, middle = best
            below = binned[rows, k] <= cut
            way = monotonic[k]
            left = grow(rows[below], level + 1, middle if way < 0 else low, middle if way > 0 else high)
            right = grow(rows[~below], level + 1, middle if way > 0 else low, middle if way < 0 else high)
            nodes[here][:4] = [k, float(edges[k][cut]), left, right]
        return here

    def flat(roots: list[int], base: float) -> Trees:
        feature, threshold, left, right, value = np.array(nodes, float).reshape(-1, 5).T
        return Trees(np.array(roots, int), feature.astype(int), threshold, left.astype(int), right.astype(int), value, base, depth)

    roots: list[int] = []
    for _ in range(trees if len(np.unique(labels)) == 2 else 0):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        roots.append(grow(np.arange(len(labels)), 0, -np.inf, np.inf))
        total += flat(roots[-1:], 0.0).margin(table)
    return flat(roots, base)
