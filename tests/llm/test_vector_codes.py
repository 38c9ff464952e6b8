"""Product codes against a plain computation of the same rounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lendlens.llm.vector_codes import encode_vectors

SCHEMA = "vec_id long, embedding array<float>, codes string"


def plain_codes(vectors, parts, entries, rounds):
    """Codes and errors with every distance computed directly."""
    width = vectors.shape[1] // parts
    cut = vectors.reshape(len(vectors), parts, width)
    books = cut[:entries].copy()

    def nearest():
        return ((cut[:, None] - books[None]) ** 2).sum(3)

    for _ in range(rounds):
        own = nearest().argmin(1)
        for part in range(parts):
            for entry in set(own[:, part]):
                books[entry, part] = cut[own[:, part] == entry, part].sum(0) // (own[:, part] == entry).sum()
    return nearest().argmin(1).tolist(), nearest().min(1).sum(1).tolist()


@pytest.mark.parametrize("rows, spread", [(300, 1.0), (5, 1.0), (200, 9000.0)])
def test_codes_match_a_plain_computation(spark, rows, spread):
    x = np.random.default_rng(rows).normal(size=(rows, 8)).astype(np.float32) * spread
    x[rows // 2:rows // 2 + 2] = x[0]  # copies, so that entries tie
    odd = [(9000, None), (9001, []), (9002, [None] * 8), (9003, [math.nan] + [0.0] * 7), (9004, [math.inf] + [0.0] * 7)]
    docs = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)] + [(i, v, "x") for i, v in odd if v != []], SCHEMA)
    coded, books = encode_vectors(docs.withColumnRenamed("codes", "row").repartition(3), 2, 16, 3, 100)
    found = {r.vec_id: (r.codes, r.error) for r in coded.collect()}
    codes, errors = plain_codes(np.floor(x.astype(float) * 100).astype(np.int64), 2, 16, 3)
    assert found == {i: (c, e) for i, (c, e) in enumerate(zip(codes, errors))}
    assert books.entries.shape == (2, min(rows, 16), 4) and len(books.digest()) == 64


def test_no_usable_vector_gives_no_rows(spark):
    for rows in ([], [(1, None, "")]):
        coded, books = encode_vectors(spark.createDataFrame(rows, SCHEMA).drop("codes"), 4, 256, 4, 1024)
        assert books is None and coded.collect() == [] and coded.columns == ["vec_id", "codes", "error"]


def test_vectors_that_cannot_be_cut_fail_the_job(spark):
    with pytest.raises(Exception, match="no multiple of 4"):
        encode_vectors(spark.createDataFrame([(1, [1.0] * 6, "")], SCHEMA), 4, 2, 1, 10)
