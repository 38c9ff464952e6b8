"""Boosted trees against a plain calculation over all rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lendlens.operators import boosting, models

PENALTY, MIN_WEIGHT = 1.0, 5.0


def grow(x, g, h, depth):
    """Leaf value of every row: splits with the greatest gain, leaves shrunk by the penalty."""
    def score(rows):
        return g[rows].sum() ** 2 / (h[rows].sum() + PENALTY)

    everyone = np.ones(len(x), bool)
    best = (0, None)
    for column in x.T if depth else ():
        for cut in np.unique(column)[:-1]:
            left = column <= cut
            if min(h[left].sum(), h[~left].sum()) >= MIN_WEIGHT:
                best = max(best, (score(left) + score(~left) - score(everyone), (column, cut)), key=lambda found: found[0])
    if best[0] <= 1e-6:
        return np.full(len(x), -g.sum() / (h.sum() + PENALTY))
    left, values = best[1][0] <= best[1][1], np.empty(len(x))
    for side in (left, ~left):
        values[side] = grow(x[side], g[side], h[side], depth - 1)
    return values


def test_trees_match_a_plain_calculation(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 6, (25_000, 3)).astype(float)
    y = (rng.random(len(x)) < 0.05 + 0.3 * (x[:, 0] * x[:, 1] > 12) + 0.1 * (x[:, 2] > 3)).astype(int)
    table = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "serious_dlq_2yrs": y})).coalesce(1)
    params = models.BoostingParams(trees=3, depth=3, learning_rate=0.3, subsample=1.0, feature_fraction=1.0)
    model = models.train_boosted_trees(table, params, ("a", "b", "c"))

    weight, margin = np.where(y == 1, (y == 0).sum() / y.sum(), 1.0), np.zeros(len(x))
    for _ in range(params.trees):
        p = 1 / (1 + np.exp(-margin))
        margin += params.learning_rate * grow(x, weight * (p - y), weight * p * (1 - p), params.depth)
    wanted = {tuple(row): 1 / (1 + np.exp(-m)) for row, m in zip(x, margin)}
    for r in models.predict_default_proba(model, table.select("a", "b", "c").distinct(), ("a", "b", "c")).collect():
        assert r.default_proba == pytest.approx(wanted[r.a, r.b, r.c], abs=1e-5)


def test_features_added_up_together_have_their_own_sums():
    rng = np.random.default_rng(3)
    sizes = [60, 3, 63, 5, 2, 40]
    bins = np.stack([rng.integers(0, n, 9_000) for n in sizes]).astype(np.uint8)
    block = boosting.Block(((1, 4_000), (2, 5_000)), bins, np.where(bins[1] > 1, 7, -1).astype(np.float32), np.zeros(9_000, np.float32))
    blocks = [boosting._sampled(block, 0.5, (42, number)) for number in range(2)]
    tree, columns = boosting.Tree.empty(2), [0, 1, 2, 4, 5]
    tree.feature[0], tree.cut[0], tree.lighter[0] = 1, 0, 0  # the lighter child holds the rows in the lowest bin of feature 1
    assert len(boosting._together(columns, sizes)) < len(columns)
    for level, seen in ((0, np.ones(9_000, bool)), (1, bins[1] == 0)):
        sums, = boosting._histograms(iter(blocks), tree, level, columns, sizes)
        for i, column in enumerate(columns):
            for k in range(2):
                slopes = sum(b.slopes[k].astype(float) for b in blocks)
                assert sums[k, 0, i] == pytest.approx(np.bincount(bins[column][seen], slopes[seen], max(sizes)))


def test_equally_good_splits_go_to_the_earlier_feature():
    sums = np.zeros((2, 1, 2, 3))
    sums[0, 0], sums[1, 0] = [[-30, 10, 20], [-30 * (1 + 1e-13), 10, 20]], 50
    tree = boosting.Tree.empty(1)
    boosting._grow(tree, 0, [4, 7], sums, MIN_WEIGHT, PENALTY)
    assert (tree.feature[0], tree.cut[0]) == (4, 0)
