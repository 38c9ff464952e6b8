"""Profiling, splits and top shares against brute force on rows the test builds."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendlens.operators import metrics, models, profiling, ranking
from lendlens.operators.survival import _progression_sums
from lendlens.plans import borrowers as borrower_plans


def test_column_quantiles_equal_numpy_with_hot_values_and_nulls(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"smooth": rng.lognormal(size=30_000), "hot": np.where(rng.random(30_000) < 0.6, 1.5, rng.normal(size=30_000)),
                        "few": np.where(np.arange(30_000) < 7, np.arange(30_000), np.nan), "none": np.nan})
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got, row = ranking.column_quantiles(df, {c: F.col(c) for c in pdf}, probs, [F.count(F.lit(1)).alias("rows")])
    assert row["rows"] == 30_000 and not [key for key in got if key[0] == "none"]
    for c in ("smooth", "hot", "few"):
        for p in probs:
            assert got[c, p] == pytest.approx(float(np.quantile(pdf[c].dropna(), p)), rel=1e-12)


def test_column_quantiles_stay_exact_when_the_sketch_is_wrong(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.lognormal(size=30_000)
    df = spark.createDataFrame(pd.DataFrame({"x": x})).select("x", F.when(F.col("x") > 1, math.nan).otherwise(F.col("x")).alias("some_nan"))
    columns, wanted = {c: F.col(c) for c in df.columns}, {"x": [0.5, 0.99], "some_nan": [0.3, 0.9]}

    def check():
        got, _ = ranking.column_quantiles(df, columns, wanted)
        assert {p: got["x", p] for p in wanted["x"]} == pytest.approx({p: np.quantile(x, p) for p in wanted["x"]}, rel=1e-12)
        assert got["some_nan", 0.3] == pytest.approx(np.quantile(x, 0.3), rel=1e-12)  # NaN counts as the greatest value
        assert math.isnan(got["some_nan", 0.9]) and len(got) == 4

    check()
    monkeypatch.setattr(ranking, "_bracket_sketch", lambda value, probs, margin: F.array(*[F.min(value)] * (2 * len(probs))))
    check()


def test_correlations_drop_missing_values_per_pair(spark):
    rows = [(1.0, 2.0, 5.0, None), (2.0, 1.0, 5.0, None), (3.0, None, 5.0, 1.0), (4.0, 7.0, 5.0, None), (None, 9.0, 0.1, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    r = {(x.column_a, x.column_b): x.r for x in profiling.correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    assert len(r) == 16 and r["a", "a"] == pytest.approx(1.0)
    assert r["a", "b"] == r["b", "a"] == pytest.approx(np.corrcoef([1, 2, 4], [2, 1, 7])[0, 1])
    assert r["a", "c"] is None  # c is constant where a is known
    assert r["a", "d"] is None and r["b", "d"] is None  # fewer than two rows
    empty = profiling.correlation_matrix(df.limit(0), ["a", "b"]).collect()
    assert len(empty) == 4 and all(x.r is None for x in empty)


def test_split_keeps_quotas_when_keys_repeat(spark):
    rows = [("train", i // 50, int(i % 3 == 0)) for i in range(1000)]  # every key fifty times
    df = spark.createDataFrame(rows, "source_flag string, id long, serious_dlq_2yrs int")
    split = models.stratified_split(df)
    held = {r.serious_dlq_2yrs: r["count"] for r in split.where("split = 'holdout'").groupBy("serious_dlq_2yrs").count().collect()}
    assert held == models.holdout_quotas({0: 666, 1: 334}) and split.count() == 1000


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_top_share_cuts_a_large_tie_by_id(spark, seed):
    rng = np.random.default_rng(seed)
    n = 2000
    pdf = pd.DataFrame({"id": rng.permutation(n), "default_proba": np.where(rng.random(n) < 0.4, 0.9, np.round(rng.random(n), 2)),
                        "serious_dlq_2yrs": rng.integers(0, 2, n)})
    top = pdf.sort_values(["default_proba", "id"], ascending=[False, True]).head(200)
    got = metrics.top_decile_metrics(spark.createDataFrame(pdf)).first()
    assert (got.top_decile_n, got.hits) == (200, top["serious_dlq_2yrs"].sum())


def test_metrics_of_no_scored_rows(spark):
    none = spark.createDataFrame([(1, None, 1)], "id long, default_proba double, serious_dlq_2yrs int")
    assert tuple(metrics.roc_auc(none).first()) == (None, 0, 0)
    assert tuple(metrics.top_decile_metrics(none).first()) == (1, 0, 0.0, 0.0)


@pytest.mark.parametrize("x, d", [(1.0, 1), (1.0, 200_000), (3.7, 5000), (1e6, 30_000)])
def test_tied_event_sums_equal_the_added_terms(x, d):
    terms = x + np.arange(d)
    assert _progression_sums(x, d) == pytest.approx((np.log(terms).sum(), (1 / terms).sum(), (1 / terms**2).sum()), rel=1e-12)


def test_sql_of_analysts_reads_the_borrowers_table(spark, sf001):
    statement = "SELECT source_flag, revolving_utilization_bucket, count(*) AS n, sum(id) AS ids FROM borrowers GROUP BY 1, 2"
    counts = Counter()
    for r in borrower_plans.engineer_features(spark, sf001).select("source_flag", "revolving_utilization_bucket", "id").collect():
        counts[r[0], r[1], "n"] += 1
        counts[r[0], r[1], "ids"] += r[2]
    for r in borrower_plans.run_sql(spark, sf001, statement).collect():
        assert (r.n, r.ids) == (counts.pop((r[0], r[1], "n")), counts.pop((r[0], r[1], "ids")))
    assert not counts
    assert borrower_plans.run_sql(spark, sf001).first()[:2] == borrower_plans.default_rate_overall(spark, sf001).first()[:2]
