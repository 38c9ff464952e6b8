"""SimHash near-duplicates, found exactly with vantage-point trees.

Texts get 64-bit fingerprints of their word shingles; texts whose
fingerprints differ in few bits are linked, and linked texts form groups.

Equal fingerprints are merged first.  A vantage-point tree built from a
bounded sample cuts the fingerprints into shards by Hamming distance: each
node has a vantage fingerprint and a radius, and by the triangle inequality a
fingerprint further than ``max_bits`` from the boundary has no partner on the
other side.  A fingerprint lives in one shard and also visits the shards
whose boundary it is near, so no pair is missed.  Inside a shard the tree is
grown further, down to blocks that are compared pair by pair.  A shard passes
on a spanning star of each group it finds, never all its pairs.

Random 64-bit fingerprints lie about 32 bits apart, so a node sends most of
them to both sides: the work grows with about the power 1.8 of the number of
different fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import settled, without_ids
from .components import connected_components

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
SAMPLE = 2048  # fingerprints from which the shard tree is built
SHARD_ROWS = 16_384  # wanted fingerprints per shard
MAX_DEPTH = 12
BLOCK_PAIRS = 1 << 21  # pairs compared in one step


def simhash(text: bytes, width: int) -> int:
    """Fingerprint of a UTF-8 text: bit i is set if it is set in over half of the shingle hashes.

    Words are runs between ASCII white space, A-Z in lower case.  A text of
    fewer than ``width`` words is one shingle; a text without words has
    fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed long) of every row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((simhash(t.as_py() or b"", width) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def build_tree(points: np.ndarray, depth: int) -> tuple | None:
    """A vantage-point tree ``(vantage, radius, inner, outer)`` over ``points``; None is a leaf."""
    if depth == 0 or len(points) < 2:
        return None
    vantage = points[0]
    far = np.bitwise_count(points ^ vantage)
    radius = int(np.median(far))
    inside = far <= radius
    if inside.all():
        return None
    return (vantage, radius, build_tree(points[inside], depth - 1), build_tree(points[~inside], depth - 1))


def shards_of(tree: tuple | None, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``(index, leaf)``: for every point each leaf within ``reach`` of it; 0 gives only its own leaf."""
    found, open_ = [], [(tree, 1, np.arange(len(points)))]
    while open_:
        node, leaf, rows = open_.pop()
        if node is None:
            found.append((rows, np.full(len(rows), leaf, np.int64)))
            continue
        vantage, radius, inner, outer = node
        far = np.bitwise_count(points[rows] ^ vantage).astype(np.int64)
        open_ += [(inner, 2 * leaf, rows[far - reach <= radius]), (outer, 2 * leaf + 1, rows[far + reach > radius])]
    return np.concatenate([r for r, _ in found]), np.concatenate([x for _, x in found])


class Groups:
    """Labels of the points of one shard; linked points get the same label."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        x, y = self.label[a], self.label[b]
        apart = x != y
        while apart.any():
            high, low = np.maximum(x[apart], y[apart]), np.minimum(x[apart], y[apart])
            new = np.arange(len(self.label))
            np.minimum.at(new, high, low)
            while (new[new] != new).any():
                new = new[new]
            self.label = new[self.label]
            x, y = self.label[a], self.label[b]
            apart = x != y


def link_near(points: np.ndarray, own: np.ndarray, others: np.ndarray, reach: int, groups: Groups) -> None:
    """Link each of ``own`` to all of ``others`` within ``reach`` bits, pruning by triangle bounds."""
    open_ = [(own, others)]
    while open_:
        a, b = open_.pop()
        if not len(a) or not len(b):
            continue
        if len(a) * len(b) > BLOCK_PAIRS:
            vantage = points[a[len(a) // 2]]
            far_a = np.bitwise_count(points[a] ^ vantage).astype(np.int64)
            far_b = np.bitwise_count(points[b] ^ vantage).astype(np.int64)
            radius = int(np.median(far_a))
            inner, near, beyond = far_a <= radius, far_b - reach <= radius, far_b + reach > radius
            if not inner.all() and not (near.all() and beyond.all()):
                open_ += [(a[inner], b[near]), (a[~inner], b[beyond])]
                continue
        step = max(1, BLOCK_PAIRS // len(b))
        for start in range(0, len(a), step):
            block = a[start:start + step]
            i, j = np.nonzero(np.bitwise_count(points[block][:, None] ^ points[b][None, :]) <= reach)
            groups.link(block[i], b[j])


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the rows of ``prints`` (``id``, distinct ``fingerprint``) that near pairs connect."""
    spark = prints.sparkSession
    count = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).select("fingerprint").collect()
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, count) / SHARD_ROWS))))
    tree = build_tree(np.array([r[0] for r in sample], np.int64).view(np.uint64), depth)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            home = np.empty(len(points), np.int64)
            rows, leaf = shards_of(tree, points, 0)
            home[rows] = leaf
            rows, leaf = shards_of(tree, points, max_bits)
            # the pair of two shards is looked for in the lower one only
            wanted = leaf <= home[rows]
            rows, leaf = rows[wanted], leaf[wanted]
            yield pd.DataFrame({"shard": leaf, "own": leaf == home[rows], "id": batch["id"].to_numpy()[rows],
                                "fingerprint": points[rows].view(np.int64)})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id")
        points, own = shard["fingerprint"].to_numpy(np.int64).view(np.uint64), shard["own"].to_numpy(bool)
        groups = Groups(len(points))
        link_near(points, np.flatnonzero(own), np.arange(len(points)), max_bits, groups)
        ids, linked = shard["id"].to_numpy(), groups.label != np.arange(len(points))
        return pd.DataFrame({"a": ids[linked], "b": ids[groups.label[linked]]})

    routed = prints.select("id", "fingerprint").mapInPandas(route, "shard long, own boolean, id long, fingerprint long")
    shuffles = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    return routed.repartition(max(shuffles, 2 ** depth), "shard").groupBy("shard").applyInPandas(search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int, max_bits: int, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest id that a chain of links reaches, where
    a link joins fingerprints at most ``max_bits`` apart.  Ids are integers;
    a row with a null id gets its fingerprint's group but never names one.
    An empty table gives no rows, and other columns are ignored.
    """
    facts = settled(fingerprints(docs, width, id_col, text_col))
    merged = settled(facts.groupBy("fingerprint").agg(F.min("id").alias("id")).where("id is not null"))
    groups = connected_components(near_links(merged, max_bits))
    named = settled(merged.join(groups, merged["id"] == groups["node"], "left")
                    .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return facts.join(named, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int, max_bits: int, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group, all columns as they were."""
    groups = near_duplicate_groups(docs, width, max_bits, id_col, text_col)
    return without_ids(docs, settled(groups.where(F.col(id_col) != F.col("component_id")).select(id_col)), id_col)
