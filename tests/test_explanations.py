"""Shapley values of boosted trees against their definition."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.operators import explanations, models

FEATURES = ("a", "b", "c", "unused")


def expected(nodes, number, row, known):
    """Value of a subtree when only the features in ``known`` are known."""
    node = nodes[number]
    if node.leftChild < 0:
        return node.prediction
    left, right = (expected(nodes, child, row, known) for child in (node.leftChild, node.rightChild))
    if node.split.featureIndex in known:
        return left if row[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0] else right
    n_left, n_right = (nodes[child].impurityStats[0] for child in (node.leftChild, node.rightChild))
    return (left * n_left + right * n_right) / (n_left + n_right)


def test_contributions_are_the_mean_over_all_orders(spark, scratch):
    rng = np.random.default_rng(3)
    data = [(float(a), float(b), float(c), 1.0, int(rng.random() < (a * b > 6) * 0.7 + (c > 2) * 0.2))
            for a, b, c in rng.integers(0, 6, (600, 3))]
    table = spark.createDataFrame(data, "a double, b double, c double, unused double, serious_dlq_2yrs int").coalesce(1)
    model = models.train_boosted_trees(table, models.BoostingParams(trees=6, depth=4, learning_rate=0.3), FEATURES)
    model.save(f"{scratch}/model")
    stored = spark.read.parquet(f"{scratch}/model/data")
    explainer = explanations.read_explainer(model, stored)
    asked = table.limit(25).unionByName(table.limit(1).withColumn("a", F.lit(float("nan"))))
    rows = models.predict_default_proba(model, asked, FEATURES).withColumn(
        "effects", explanations.contributions(explainer, F.array(*FEATURES))).withColumn(
        "reason", explanations.main_reason(F.col("effects"), FEATURES)).collect()

    trees = {}
    for r in stored.select("treeID", "nodeData.*").collect():
        trees.setdefault(r.treeID, {})[r.id] = r

    def value(row, known):
        return 2 * sum(model.treeWeights[t] * expected(nodes, 0, row, known) for t, nodes in trees.items())

    orders = list(permutations(range(4)))
    for r in rows:
        x = [r[f] for f in FEATURES]
        effects = [np.mean([value(x, {*order[:order.index(i)], i}) - value(x, set(order[:order.index(i)])) for order in orders])
                   for i in range(4)]
        assert r.effects == pytest.approx(effects, abs=1e-9) and r.effects[3] == 0
        assert explainer.base_value + sum(r.effects) == pytest.approx(np.log(r.default_proba / (1 - r.default_proba)), abs=1e-6)
        assert r.reason == (FEATURES[int(np.argmax(r.effects))] if max(r.effects) > 0 else None)


def test_no_reason_without_a_raising_feature(spark):
    rows = spark.createDataFrame([([-1.0, 0.0],), ([2.0, 2.0],)], "e array<double>")
    assert [r[0] for r in rows.select(explanations.main_reason(F.col("e"), ["x", "y"])).collect()] == [None, "x"]
