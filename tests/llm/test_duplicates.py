"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lendlens.llm.components import connected_components
from lendlens.llm.exact_dedup import copy_groups, drop_copies, repeated_cells
from lendlens.llm.simhash import build_tree, drop_near_duplicates, near_duplicate_groups, near_links, shards_of

TEXTS = ["a b c", "abc", " a\tb c ", "other", "", None, " \n", "Other", "é e", "unique text", "ab c", "x" * 50_000]


def expected_copies(texts):
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    return {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for _, i in g}


def test_exact_copies_match_brute_force(make_docs):
    rows = copy_groups(make_docs(*TEXTS).withColumn("digest", F.lit("clash")).withColumn("size", F.lit(1))).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected_copies(list(enumerate(TEXTS)))
    assert len(rows) == len(TEXTS)


def test_dropping_copies_keeps_all_columns_and_one_row_per_group(make_docs):
    docs = make_docs(*TEXTS, (0, "a b c")).withColumn("row", F.lit(1)).withColumn("suspect", F.lit("kept"))
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({v[0] for v in expected_copies(list(enumerate(TEXTS))).values()})


def test_filter_marks_every_repeated_digest_and_few_others(spark):
    rows = spark.range(20_000).select(F.sha2((F.col("id") % 19_000).cast("string"), 256).alias("digest"))
    bits = repeated_cells(rows).agg(F.sum(F.bitmap_count("bits"))).first()[0]
    assert 1_900 <= bits <= 4_500  # two bits for each of the 1,000 repeated digests, and some chance hits


def test_empty_tables_and_tables_without_copies(make_docs):
    assert copy_groups(make_docs()).count() == 0 and drop_copies(make_docs()).count() == 0
    assert drop_copies(make_docs("one", "two")).count() == 2
    assert near_duplicate_groups(make_docs(), 4, 4).count() == 0 and drop_near_duplicates(make_docs(), 4, 4).count() == 0


def brute_fingerprint(text: str, width: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + width]).encode(), 42) for i in range(max(1, len(words) - width + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    label = {i: i for i in ids}
    for a, b in linked:
        low, high = sorted((label[a], label[b]))
        label = {i: low if x == high else x for i, x in label.items()}
    return label


def test_near_duplicates_match_brute_force(make_docs):
    rng = random.Random(5)
    texts = ["", None, "One", "one", "two words", "É é"]
    for _ in range(12):
        words = rng.choices("alpha beta gamma delta epsilon zeta eta theta iota kappa".split(), k=120)
        texts += [" ".join(words), " ".join([*words[:-1], "changed"]), " ".join(words).upper()]
    rows = near_duplicate_groups(make_docs(*texts).withColumn("fingerprint", F.lit(1)), 4, 4).collect()
    prints = {i: brute_fingerprint(t or "", 4) for i, t in enumerate(texts)}
    label = components(prints, [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4])
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{p:016x}", label[i]) for i, p in prints.items()}
    kept = drop_near_duplicates(make_docs(*texts), 4, 4)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))


@pytest.mark.parametrize("depth", [0, 3])
def test_no_near_pair_is_lost_between_shards(spark, monkeypatch, depth):
    monkeypatch.setattr("lendlens.llm.simhash.SHARD_ROWS", 4000 >> depth)
    monkeypatch.setattr("lendlens.llm.simhash.BLOCK_PAIRS", 1 << 12)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 1000, np.uint64)
    near = base[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (1000, 3), np.uint64))
    points = np.unique(np.concatenate([base, near.ravel()]))
    prints = spark.createDataFrame([(i, int(p)) for i, p in enumerate(points.view(np.int64))], "id long, fingerprint long")
    found = {r.node: r.component for r in connected_components(near_links(prints, 4)).collect()}
    pairs = np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4)
    label = components(range(len(points)), [(int(a), int(b)) for a, b in pairs if a < b])
    assert {i: found.get(i, i) for i in label} == label


def test_tree_sends_each_point_home_and_to_every_reachable_shard():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 1 << 63, 500, np.uint64)
    tree = build_tree(points, 3)
    rows, homes = shards_of(tree, points, 0)
    assert sorted(rows) == list(range(500)) and len(set(homes)) == 8
    visits = set(zip(*(x.tolist() for x in shards_of(tree, points, 4))))
    home = dict(zip(rows.tolist(), homes.tolist()))
    for a, b in np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4).tolist():
        assert (b, home[a]) in visits


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2), (300, 301), (301, 300)]
    rows = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.node: r.component for r in rows} == {
        **dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 300: 300, 301: 300}
    assert len(rows) == 41 + 60 + 2
