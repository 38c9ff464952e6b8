"""Why a borrower's default score is what it is: exact Shapley values of boosted trees.

A tree's expected value when only some features are known follows the splits
on known features and averages both branches of the others by their share of
the training weight.  For one leaf that is a product over the few features on
its path, so its Shapley values depend only on which of these features lead
towards the leaf.  They are summed over neighbouring leaves and tabulated by the
outcome of the few splits above them; scoring looks them up, in Arrow batches on
the executors.  What reaches the driver has the size of the
model, whatever the number of borrowers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import factorial, inf

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLITS_PER_TABLE = 8  # half a tree of depth 4; a table has two to this power entries for each feature
LOG_ODDS_PER_MARGIN = 2.0  # the probability is 1 / (1 + exp(-2 * margin))


@dataclass(frozen=True)
class SplitTable:
    """Shapley values of a few neighbouring leaves of a tree, summed for every outcome of the splits that lead to them.

    Split i asks whether a row's bin of ``features[i]`` is above ``cuts[i]``;
    bit i of an outcome is the answer.  ``effects[k, outcome]`` belongs to the
    feature ``explained[k]``.
    """

    features: tuple[int, ...]
    cuts: tuple[int, ...]
    explained: tuple[int, ...]
    effects: np.ndarray


@dataclass(frozen=True)
class Explainer:
    """``thresholds`` are, per feature, all values that the model splits at, in ascending order."""

    base_value: float
    thresholds: tuple[np.ndarray, ...]
    tables: tuple[SplitTable, ...]

    @property
    def n_features(self) -> int:
        return len(self.thresholds)

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """Shapley values in log odds: one row per row of ``x``, one column per feature."""
        found = np.zeros((self.n_features, len(x)))
        # a missing value sorts last, so it never goes to the lower side
        bins = [np.searchsorted(t, column).astype(np.min_scalar_type(len(t))) for t, column in zip(self.thresholds, x.T)]
        for table in self.tables:
            outcome = np.zeros(len(x), np.min_scalar_type((1 << len(table.cuts)) - 1))
            for i, (feature, cut) in enumerate(zip(table.features, table.cuts)):
                outcome |= (bins[feature] > cut).astype(outcome.dtype) << i
            at = outcome.astype(np.intp)
            for feature, effects in zip(table.explained, table.effects):
                found[feature] += effects[at]
        return found.T


def _leaves(nodes: dict[int, dict], weight: float) -> list[tuple[float, dict[int, tuple[float, float, float]]]]:
    """Value and path of every leaf of a tree; a path holds ``(low, high, share)`` for each feature split on."""
    found, open_ = [], [(0, {})]
    while open_:
        number, path = open_.pop()
        node = nodes[number]
        if node["leftChild"] < 0:
            found.append((weight * node["prediction"], path))
            continue
        feature, threshold = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
        left, right = nodes[node["leftChild"]], nodes[node["rightChild"]]
        rows_left, rows_right = left["impurityStats"][0], right["impurityStats"][0]
        low, high, share = path.get(feature, (-inf, inf, 1.0))
        share_left = rows_left / (rows_left + rows_right)
        open_ += [(node["leftChild"], path | {feature: (low, min(high, threshold), share * share_left)}),
                  (node["rightChild"], path | {feature: (max(low, threshold), high, share * (1 - share_left))})]
    return found


def _effects(values: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Shapley values ``[leaf, pattern, feature]`` of leaves with the given values and branch shares."""
    leaves, d = shares.shape
    leads = (np.arange(1 << d)[:, None] >> np.arange(d)) & 1
    effects = np.zeros((leaves, 1 << d, d))
    for i in range(d):
        others = [j for j in range(d) if j != i]
        for size in range(d):
            weight = factorial(size) * factorial(d - size - 1) / factorial(d)
            for known in combinations(others, size):
                unknown = [j for j in others if j not in known]
                effects[:, :, i] += weight * shares[:, unknown].prod(axis=1)[:, None] * leads[:, list(known)].prod(axis=1)
        effects[:, :, i] *= values[:, None] * (leads[:, i] - shares[:, i, None])
    return effects


def _table(leaves: Sequence[tuple[dict, np.ndarray]], splits: Sequence[tuple[int, float]],
           thresholds: Sequence[np.ndarray]) -> SplitTable:
    """Sum the effects of leaves, given with their paths, for every outcome of ``splits``."""
    outcomes = np.arange(1 << len(splits))
    above = {split: (outcomes >> i & 1).astype(bool) for i, split in enumerate(splits)}
    explained = sorted({f for path, _ in leaves for f in path})
    effects = np.zeros((len(explained), len(outcomes)))
    for path, of_leaf in leaves:
        pattern = np.zeros(len(outcomes), np.int64)
        for i, (f, (low, high, _)) in enumerate(path.items()):
            leads = above.get((f, low), True) & ~above.get((f, high), np.False_)
            pattern |= np.asarray(leads, np.int64) << i
        for i, f in enumerate(path):
            effects[explained.index(f)] += of_leaf[pattern, i]
    cuts = tuple(int(np.searchsorted(thresholds[f], bound)) for f, bound in splits)
    return SplitTable(tuple(f for f, _ in splits), cuts, tuple(explained), effects)


def read_explainer(model: GBTClassificationModel, nodes: DataFrame) -> Explainer:
    """Tabulate ``model``, whose stored tree nodes (the ``data`` table of a saved model) are ``nodes``.

    All its features must be continuous.
    """
    trees: dict[int, dict[int, dict]] = {}
    for row in nodes.select("treeID", "nodeData.*").collect():
        if row["split"]["numCategories"] >= 0:
            raise ValueError("categorical splits are not supported")
        trees.setdefault(row["treeID"], {})[row["id"]] = row.asDict(recursive=True)
    base, leaves = 0.0, []
    for number in sorted(trees):
        for value, path in _leaves(trees[number], LOG_ODDS_PER_MARGIN * model.treeWeights[number]):
            base += value * float(np.prod([share for _, _, share in path.values()]))
            if path:
                leaves.append((number, value, path))
    effects: list[np.ndarray] = [np.empty(0)] * len(leaves)
    for size in {len(path) for _, _, path in leaves}:
        alike = [i for i, (_, _, path) in enumerate(leaves) if len(path) == size]
        shares = np.array([[share for _, _, share in leaves[i][2].values()] for i in alike])
        for i, found in zip(alike, _effects(np.array([leaves[i][1] for i in alike]), shares)):
            effects[i] = found

    thresholds = tuple(np.unique([bound for _, _, path in leaves if f in path for bound in path[f][:2] if abs(bound) < inf])
                       for f in range(model.numFeatures))
    tables, group, splits = [], [], set()
    for i, (number, _, path) in enumerate(leaves):
        own = {(f, bound) for f, bounds in path.items() for bound in bounds[:2] if abs(bound) < inf}
        if group and (leaves[group[0]][0] != number or len(splits | own) > SPLITS_PER_TABLE):
            tables.append(_table([(leaves[k][2], effects[k]) for k in group], sorted(splits), thresholds))
            group, splits = [], set()
        group.append(i)
        splits |= own
    if group:
        tables.append(_table([(leaves[k][2], effects[k]) for k in group], sorted(splits), thresholds))
    return Explainer(base, thresholds, tuple(tables))


def contributions(explainer: Explainer, features: Column) -> Column:
    """Array of Shapley values for an array of feature values in the model's order."""
    @F.pandas_udf("array<double>")
    def explain(rows: pd.Series) -> pd.Series:
        x = np.array([np.asarray(row, float) for row in rows]).reshape(len(rows), explainer.n_features)
        return pd.Series(list(explainer.contributions(x)))

    return explain(features)


def main_reason(effects: Column, names: Sequence[str]) -> Column:
    """Name of the feature that raises the score most, the earlier one on ties; null if none raises it."""
    most = F.array_max(effects)
    return F.when(most > 0, F.element_at(F.array(*[F.lit(n) for n in names]), F.array_position(effects, most).cast("int")))
