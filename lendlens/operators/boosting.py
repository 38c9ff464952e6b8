"""Gradient boosted trees from histograms that the cluster adds up.

Features are cut into at most 256 bins once, and rows are kept as blocks of
small arrays with one byte per feature.  For each level of a tree every task
adds up the loss's first and second derivatives per node, feature and bin; the
sums, whose size does not depend on the number of rows, give the level's best
splits.  Features with few bins are added up together, per combination of their
bins, from which the sums of each follow.  The result is an MLlib model, which
scores and stores like any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from math import prod
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

NO_CUT = 255  # no bin lies above it, so every row goes left
MIN_GAIN = 1e-6
SAME_GAIN = 1e-9  # gains that differ by a smaller share are equal but for the order of their sums
CHECKPOINT_TREES = 25
ROWS_PER_TASK = 10_000  # a task for fewer rows costs more time than it saves
BATCHES_PER_BLOCK = 4
MAX_COMBINATIONS = 4096  # of the bins of features that are added up together; their sums fit a processor's cache
KEPT = StorageLevel.MEMORY_AND_DISK_DESER  # blocks are read for every level, so they are not packed again


@dataclass(frozen=True)
class Block:
    """Some training rows: ``bins[feature, row]``, weights (negative for label 0) and log odds so far.

    ``slopes`` are the loss's two derivatives, zero for rows that the next tree does not see.
    Each of ``batches``, given by key and number of rows, is sampled on its own.
    """

    batches: tuple[tuple[int, int], ...]
    bins: np.ndarray
    signed_weight: np.ndarray
    margin: np.ndarray
    slopes: np.ndarray | None = None


@dataclass(frozen=True)
class Tree:
    """A full binary tree; node ``i`` has the children ``2i + 1`` (bins up to the cut) and ``2i + 2``."""

    depth: int
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    lighter: np.ndarray  # 1 where the right child has less weight, or no rows

    @classmethod
    def empty(cls, depth: int) -> Tree:
        inner = (1 << depth) - 1
        return cls(depth, np.zeros(inner, int), np.full(inner, NO_CUT, np.uint8), np.zeros(inner), np.zeros(2 * inner + 1),
                   np.ones(inner, np.uint8))

    def places(self, bins: np.ndarray, depth: int, node: int = 0) -> np.ndarray:
        """Each row's place, from the left, among the nodes ``depth`` levels below ``node``."""
        if depth == 0:
            return np.zeros(bins.shape[1], np.uint16)
        right = (bins[self.feature[node]] > self.cut[node]).astype(np.uint16)
        if depth == 1:
            return right
        if_left, if_right = (self.places(bins, depth - 1, 2 * node + side) for side in (1, 2))
        below = if_left ^ ((if_left ^ if_right) & -right)  # several times as fast as np.where
        return below | right << (depth - 1)


def cut_points(rows: DataFrame, features: Sequence[str], label_col: str, max_bins: int) -> tuple[list[np.ndarray], int]:
    """Per feature the values at which it may be split, and the number of rows.

    The values are quantiles of each class, since both classes weigh the same.
    """
    shares = [i / (max_bins // 2) for i in range(1, max_bins // 2)]
    found = rows.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.percentile_approx(F.nanvl(f, F.lit(None)), shares).alias(f) for f in features]).collect()
    return [np.unique([x for r in found for x in r[f] or ()]).astype(float) for f in features], sum(r["_rows"] for r in found)


def _blocks(rows: DataFrame, features: Sequence[str], label_col: str, weight_col: str, cuts: Sequence[np.ndarray],
            tasks: int) -> RDD:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, weight = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            bins = np.stack([np.searchsorted(c, x).astype(np.uint8) for c, x in zip(cuts, columns)])
            yield pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "weight": [weight.astype(np.float32).tobytes()]})

    def unpack(batches: Iterator[Row]) -> Iterator[Block]:
        while some := list(islice(batches, BATCHES_PER_BLOCK)):
            weights = [np.frombuffer(b["weight"], np.float32) for b in some]
            bins = [np.frombuffer(b["bins"], np.uint8).reshape(len(features), len(w)) for b, w in zip(some, weights)]
            keys = tuple((crc32(b["bins"]), len(w)) for b, w in zip(some, weights))
            weight = np.concatenate(weights)
            yield Block(keys, np.concatenate(bins, axis=1), weight, np.zeros(len(weight), np.float32))

    signed = F.when(F.col(label_col) == 1, F.col(weight_col)).otherwise(-F.col(weight_col))
    packed = rows.select(*[F.col(f).cast("double") for f in features], signed.cast("double")).mapInArrow(
        pack, "bins binary, weight binary")
    return packed.repartition(tasks).rdd.mapPartitions(unpack)


def _sampled(block: Block, subsample: float, seed: Sequence[int]) -> Block:
    """The block with the derivatives at its log odds, for a newly drawn share of the rows."""
    drawn = np.concatenate([np.random.default_rng([*seed, key]).random(n, np.float32) for key, n in block.batches]) < subsample
    weight, p = np.abs(block.signed_weight) * drawn, 1 / (1 + np.exp(-block.margin))
    return replace(block, slopes=np.stack([weight * (p - (block.signed_weight > 0)), weight * p * (1 - p)]))


def _together(columns: Sequence[int], sizes: Sequence[int]) -> list[list[int]]:
    """Groups of the features ``columns`` whose bins have at most ``MAX_COMBINATIONS`` combinations."""
    groups: list[list[int]] = []
    for column in sorted(columns, key=lambda c: -sizes[c]):
        fitting = (g for g in groups if prod(sizes[c] for c in g) * sizes[column] <= MAX_COMBINATIONS)
        group = next(fitting, None)
        if group is None:
            groups.append([column])
        else:
            group.append(column)
    return groups


def _histograms(blocks: Iterator[Block], tree: Tree, level: int, columns: Sequence[int], sizes: Sequence[int]) -> Iterator[np.ndarray]:
    """Sums of both derivatives over all rows of ``blocks``: ``[derivative, node, column, bin]``.

    Below the root only the lighter child of each node is added up; ``_siblings`` finds the other.
    """
    nodes, groups = 1 << max(0, level - 1), _together(columns, sizes)
    totals = [np.zeros((2, nodes * prod(sizes[c] for c in group))) for group in groups]
    for block in blocks:
        slopes, rows = block.slopes, slice(None)
        if level:
            place = tree.places(block.bins, level)
            rows = np.flatnonzero((place & 1) == tree.lighter[nodes - 1:2 * nodes - 1][place >> 1])
            parent, slopes = (place >> 1)[rows].astype(np.intp), slopes[:, rows]
        slopes = slopes.astype(float)
        for group, total in zip(groups, totals):
            at = block.bins[group[0]].astype(np.uint16)
            for column in group[1:]:
                at = at * np.uint16(sizes[column]) + block.bins[column]
            at = at[rows].astype(np.intp)
            if level > 1:
                at += parent * (total.shape[1] // nodes)
            for k in range(2):
                total[k] += np.bincount(at, slopes[k], total.shape[1])
    sums, place_of = np.zeros((2, nodes, len(columns), max(sizes))), {c: i for i, c in enumerate(columns)}
    for group, total in zip(groups, totals):
        combined = total.reshape(2, nodes, *[sizes[c] for c in group])
        for i, column in enumerate(group):
            others = tuple(2 + k for k in range(len(group)) if k != i)
            sums[:, :, place_of[column], :sizes[column]] = combined.sum(axis=others)
    yield sums


def _siblings(tree: Tree, level: int, above: np.ndarray, lighter: np.ndarray) -> np.ndarray:
    """Sums of all nodes of a level: a heavier child has what its lighter sibling leaves of their parent's."""
    nodes = 1 << (level - 1)
    right = tree.lighter[nodes - 1:2 * nodes - 1].astype(bool)[:, None, None]
    pairs = np.stack([np.where(right, above - lighter, lighter), np.where(right, lighter, above - lighter)], axis=2)
    return pairs.reshape(2, 2 * nodes, *above.shape[2:])


def _grow(tree: Tree, level: int, columns: np.ndarray, sums: np.ndarray, min_child_weight: float, leaf_penalty: float) -> None:
    """Split the nodes of a level where that lowers the loss most, and set their and their children's values."""
    def value(g, h):
        return -g / (h + leaf_penalty)

    def score(g, h):
        return g * g / (h + leaf_penalty)

    for place in range(1 << level):
        node = (1 << level) - 1 + place
        g_left, h_left = sums[:, place].cumsum(axis=-1)
        g, h = g_left[0, -1], h_left[0, -1]
        gain = score(g_left, h_left) + score(g - g_left, h - h_left) - score(g, h)
        gain[(h_left < min_child_weight) | (h - h_left < min_child_weight)] = 0
        i, cut = np.unravel_index((gain >= gain.max() * (1 - SAME_GAIN)).argmax(), gain.shape)
        tree.value[node] = tree.value[2 * node + 1] = value(g, h)
        if gain[i, cut] > MIN_GAIN:
            tree.feature[node], tree.cut[node], tree.gain[node] = columns[i], cut, gain[i, cut]
            tree.lighter[node] = 2 * h_left[i, cut] > h
            tree.value[2 * node + 1] = value(g_left[i, cut], h_left[i, cut])
            tree.value[2 * node + 2] = value(g - g_left[i, cut], h - h_left[i, cut])


def _advance(block: Block, tree: Tree, learning_rate: float) -> Block:
    leaves = (learning_rate * tree.value[(1 << tree.depth) - 1:]).astype(np.float32)
    return replace(block, margin=block.margin + leaves[tree.places(block.bins, tree.depth)])


def _leaf_weights(block: Block, trees: Sequence[Tree]) -> np.ndarray:
    """Weight and number of rows in each leaf: ``[weight or number, tree, leaf]``."""
    weight, found = np.abs(block.signed_weight).astype(float), []
    for tree in trees:
        at = tree.places(block.bins, tree.depth)
        found.append([np.bincount(at, weight, 1 << tree.depth), np.bincount(at, minlength=1 << tree.depth)])
    return np.array(found, float).swapaxes(0, 1)


def fit(rows: DataFrame, features: Sequence[str], label_col: str, weight_col: str, *, trees: int, depth: int, learning_rate: float,
        subsample: float, feature_fraction: float, min_child_weight: float, leaf_penalty: float, max_bins: int,
        seed: int) -> GBTClassificationModel:
    """Log-loss boosting; each tree sees a share of the rows and of the features."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    cuts, n = cut_points(rows, features, label_col, max_bins)
    tasks = max(1, min(spark.sparkContext.defaultParallelism, n // ROWS_PER_TASK))
    sizes = [len(c) + 1 for c in cuts]
    blocks = _blocks(rows, features, label_col, weight_col, cuts, tasks).map(lambda b: _sampled(b, subsample, (seed, 0))).persist(KEPT)
    grown: list[Tree] = []
    before = above = None
    try:
        for number in range(trees):
            draw = np.random.default_rng([seed, number])
            columns = np.sort(draw.permutation(len(features))[:max(1, int(feature_fraction * len(features)))])
            tree = Tree.empty(depth)
            for level in range(depth):
                sums = blocks.mapPartitions(lambda part: _histograms(part, tree, level, columns, sizes)).reduce(np.add)
                above = sums = _siblings(tree, level, above, sums) if level else sums
                _grow(tree, level, columns, sums, min_child_weight, leaf_penalty)
                if before is not None:
                    before.unpersist()
                    before = None
            grown.append(tree)
            if number + 1 < trees:
                before, blocks = blocks, blocks.map(lambda b, tree=tree, draw=(seed, number + 1): _sampled(
                    _advance(b, tree, learning_rate), subsample, draw)).persist(KEPT)
                if (number + 1) % CHECKPOINT_TREES == 0:
                    blocks.checkpoint()
        weights = blocks.map(lambda b: _leaf_weights(b, grown)).reduce(np.add)
    finally:
        for held in (before, blocks):
            if held is not None:
                held.unpersist()
    return _as_mllib(spark, grown, weights, cuts, learning_rate)


def _as_mllib(spark: SparkSession, trees: Sequence[Tree], weights: np.ndarray, cuts: Sequence[np.ndarray],
              learning_rate: float) -> GBTClassificationModel:
    """The same trees as an MLlib model, whose margin is half the log odds."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    ml, impurity = jvm.org.apache.spark.ml, jvm.org.apache.spark.mllib.tree.impurity

    def doubles(values: Sequence[float]):
        array = gateway.new_array(jvm.double, len(values))
        for i, x in enumerate(values):
            array[i] = float(x)
        return array

    def build(tree: Tree, weight: np.ndarray, count: np.ndarray, node: int = 0):
        value, total = float(tree.value[node]) / 2, float(weight.sum())
        stats = impurity.VarianceCalculator(doubles([total, total * value, total * value * value]), int(count.sum()))
        if node >= len(tree.cut) or tree.cut[node] == NO_CUT:
            return ml.tree.LeafNode(value, 0.0, stats)
        half = len(weight) // 2
        left = build(tree, weight[:half], count[:half], 2 * node + 1)
        right = build(tree, weight[half:], count[half:], 2 * node + 2)
        feature = int(tree.feature[node])
        split = ml.tree.ContinuousSplit(feature, float(cuts[feature][tree.cut[node]]))
        return ml.tree.InternalNode(value, 0.0, float(tree.gain[node]) / total, left, right, split, stats)

    built = gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(trees))
    for i, tree in enumerate(trees):
        built[i] = ml.regression.DecisionTreeRegressionModel(build(tree, weights[0, i], weights[1, i]), len(cuts))
    uid = GBTClassificationModel().uid
    return GBTClassificationModel._from_java(ml.classification.GBTClassificationModel(
        uid, built, doubles([learning_rate] * len(trees)), len(cuts), 2))
