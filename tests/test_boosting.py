"""Trees grown together equal trees grown one by one, and every board gets its best setting."""

from itertools import product

import numpy as np

from bourse.operators.boosting import boost, into_bins
from bourse.plans import evaluation


def plain_tree(x, g, h, rows, least_gain, depth):
    """{row: value} of one tree over ``rows``; all rows of x are scored."""

    def leaf(there):
        return -g[there].sum() / (h[there].sum() + 1)

    def grow(there, scored, depth):
        best, at = -np.inf, None
        for f, b in product(range(x.shape[1]), range(x.max())):
            left = x[there, f] <= b
            if depth and h[there[left]].sum() >= 1 and h[there[~left]].sum() >= 1:
                gain = sum(g[s].sum() ** 2 / (h[s].sum() + 1) for s in (there[left], there[~left]))
                if gain > best + 1e-12:
                    best, at = gain, (f, b)
        if at is None or (best - g[there].sum() ** 2 / (h[there].sum() + 1)) / 2 <= least_gain:
            return dict.fromkeys(scored, leaf(there))
        left, own = x[there, at[0]] <= at[1], x[scored, at[0]] <= at[1]
        return grow(there[left], scored[own], depth - 1) | grow(there[~left], scored[~own], depth - 1)

    value = grow(np.flatnonzero(rows), np.arange(len(x)), depth)
    return np.array([value[i] for i in range(len(x))])


def plain_boost(x, label, rows, rate, least_gain, depth, rounds):
    odds = np.zeros(len(x))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-odds))
        odds = odds + rate * plain_tree(x, p - label, p * (1 - p), rows, least_gain, depth)
    return odds


def made_up(random, rows):
    x = random.normal(size=(rows, 4))
    x[:, 3] = 1
    x[random.random((rows, 4)) < 0.02] = np.nan
    return x, (np.nan_to_num(x[:, 0]) * np.nan_to_num(x[:, 1]) + 0.4 * random.normal(size=rows) > 0).astype(float)


def test_trees_grown_together_equal_single_ones():
    random = np.random.default_rng(0)
    x, label = made_up(random, 120)
    used = random.random((5, 120)) < 0.7
    binned = into_bins(x, used[0], 8)
    rates, gains = np.array([0.5, 0.1, 0.3, 0.3, 0.3]), np.array([0, 0.5, 0.1, 2, 100])
    odds = boost(binned, label, used, rates, gains, 3, 3)
    for i, rounds in product(range(5), (1, 3)):
        assert np.allclose(odds[rounds - 1, i], plain_boost(binned, label, used[i], rates[i], gains[i], 3, rounds))


def test_every_setting_of_every_board(spark):
    random = np.random.default_rng(1)
    rows, boards = [], {}
    for board in ("one", "two"):
        x, label = made_up(random, 101)
        fold = random.integers(0, 5, 101)
        split = np.array(["train"] * 70 + ["valid"] * 30 + ["latest"])
        boards[board] = x, label, fold, split
        rows += [(board, i, str(split[i]), int(fold[i]), None if i == 100 else int(label[i]), [None if np.isnan(v) else float(v) for v in x[i]]) for i in range(101)]
    rows += [("short", i, "train", i % 5, 1, [1.0] * 4) for i in range(20)]
    table = spark.createDataFrame(rows, "board_name string, pos int, split string, fold int, y int, features array<double>")
    settings = {"rounds": (1, 3), "rates": (0.3, 0.6), "depths": (1, 2), "min_gains": (0.0, 0.8)}
    found = evaluation.compare_settings(table, **settings).collect()
    assert len(found) == 2 * 16
    for r in found:
        x, label, fold, split = boards[r.board_name]
        train, valid = split == "train", split == "valid"
        binned = into_bins(x, train)
        fits = [plain_boost(binned, label, train & (fold != k), r.rate, r.min_gain, r.depth, r.rounds) > 0 for k in range(5)]
        accuracy = np.mean([(fits[k] == label)[train & (fold == k)].mean() for k in range(5)])
        call = plain_boost(binned, label, train, r.rate, r.min_gain, r.depth, r.rounds) > 0
        assert np.isclose(r.cv_accuracy, accuracy) and r.pred == call[100]
        assert (r.tp, r.fp) == ((valid & call & (label == 1)).sum(), (valid & call & (label == 0)).sum())
        assert (r.fn, r.tn) == ((valid & ~call & (label == 1)).sum(), (valid & ~call & (label == 0)).sum())
