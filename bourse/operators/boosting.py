"""Gradient-boosted trees for many small training sets at once.

One series of daily bars is small, but choosing a model for it takes thousands of trees: every setting on every fold. Here
the trees of all settings and folds of a series grow together, level by level, from sums grouped by node, feature and
bin. A Spark task holds one series, so the work spreads over series and needs one job however many there are.

Trees follow the usual rules of second-order boosting on logistic loss: a split is worth half of what it adds to
``G**2 / (H + 1)``, the sums of gradients and curvatures, and is made if that exceeds the least gain; either side must
keep a curvature of 1.
"""

from __future__ import annotations

import numpy as np

BINS = 32  # distinct values of a feature between which a tree may split, about


def into_bins(values: np.ndarray, known: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Each column of ``values`` cut at quantiles of its ``known`` rows; missing values fall into the lowest bin."""
    out = np.zeros(values.shape, np.int64)
    for f, column in enumerate(values.T):
        there = column[known & ~np.isnan(column)]
        if len(there):
            cuts = np.unique(np.quantile(there, np.arange(1, bins) / bins, method="lower"))
            out[:, f] = np.where(np.isnan(column), 0, np.searchsorted(cuts, column))
    return out


def grow_trees(binned: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, least_gain: np.ndarray, depth: int) -> np.ndarray:
    """The value that a tree gives each row, for one tree per line of ``gradient`` and ``curvature``.

    Of equal splits the one of the first feature and the lowest bin counts.
    """
    trees, rows = gradient.shape
    columns = np.ascontiguousarray(binned.T)
    value = np.zeros(trees * rows)
    # Rows of open nodes: their place in ``value``, their node, and the tree of each node.
    place, node, tree = np.arange(trees * rows), np.repeat(np.arange(trees), rows), np.arange(trees)
    for level in range(depth + 1):
        g, h, count = gradient.ravel()[place], curvature.ravel()[place], len(tree)
        whole, weight = np.bincount(node, g, count), np.bincount(node, h, count)
        value[place] = (-whole / (weight + 1))[node]
        here = (weight >= 2)[node]  # less can't be split
        if level == depth or not here.any():
            break
        place, g, h = place[here], g[here], h[here]
        there, node = np.unique(node[here], return_inverse=True)
        whole, weight, tree, count = whole[there], weight[there], tree[there], len(there)
        best, feature, cut = np.full(count, -np.inf), np.zeros(count, np.int64), np.zeros(count, np.int64)
        row = place % rows
        for f, column in enumerate(columns):
            bins = int(column.max()) + 1
            if bins == 1:
                continue
            cell = node * bins + column.take(row)
            left, light = (np.bincount(cell, v, count * bins).reshape(count, bins).cumsum(1)[:, :-1] for v in (g, h))
            heavy = weight[:, None] - light
            gain = np.where((light >= 1) & (heavy >= 1), left**2 / (light + 1) + (whole[:, None] - left) ** 2 / (heavy + 1), -np.inf)
            at = gain.argmax(1)
            gain = gain[np.arange(count), at]
            better = gain > best
            best[better], feature[better], cut[better] = gain[better], f, at[better]
        split = ((best - whole**2 / (weight + 1)) / 2 > least_gain[tree])[node]
        place, node = place[split], node[split]
        node = 2 * node + (binned[place % rows, feature[node]] > cut[node])
        tree = np.repeat(tree, 2)
    return value.reshape(trees, rows)


def boost(binned: np.ndarray, label: np.ndarray, used: np.ndarray, rates: np.ndarray, least_gains: np.ndarray, depth: int, rounds: int) -> np.ndarray:
    """Log-odds of class 1 (round, model, row) after each round.

    Model i learns from the rows where ``used[i]``, with its own learning rate and least gain; all rows are scored.
    """
    odds, out = np.zeros(used.shape), []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-odds))
        odds = odds + rates[:, None] * grow_trees(binned, (p - label) * used, p * (1 - p) * used, least_gains, depth)
        out.append(odds)
    return np.stack(out)
