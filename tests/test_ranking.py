"""Distributed order statistics against brute force on rows the test builds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendlens.operators import ranking


def _frame(spark, values, groups=None):
    pdf = pd.DataFrame({"v": values, "g": groups if groups is not None else ["a"] * len(values)})
    return spark.createDataFrame(pdf)


@pytest.mark.parametrize("n", [1, 2, 7, 30_000])
def test_quantiles_equal_numpy_linear_interpolation(spark, n):
    rng = np.random.default_rng(n)
    vals = rng.lognormal(size=n)
    vals[: n // 3] = 1.25  # a hot value holding a third of the rows
    vals = np.round(vals, 3)
    df = _frame(spark, vals.tolist())
    probs = [0.0, 0.01, 0.25, 0.5, 0.7, 0.9, 0.99, 1.0]
    got = {r.q: r.value for r in ranking.quantiles(df, "v", probs).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)


def test_grouped_quantiles_skip_nulls_and_keep_null_groups(spark):
    rng = np.random.default_rng(7)
    vals = rng.normal(size=25_000)
    groups = np.where(rng.random(25_000) < 0.6, "big", None).astype(object)
    pdf = pd.DataFrame({"v": vals, "g": groups})
    pdf.loc[::11, "v"] = None
    df = spark.createDataFrame(pdf)
    got = {(r.g, r.q): r.value for r in ranking.quantiles(df, "v", [0.5, 0.9], ["g"]).collect()}
    for key, sub in pdf.groupby(pdf["g"].fillna("<null>")):
        g = None if key == "<null>" else key
        x = sub["v"].dropna().to_numpy()
        for p in (0.5, 0.9):
            assert got[(g, p)] == pytest.approx(float(np.quantile(x, p)), rel=1e-12)


def test_running_totals_match_cumulative_sums(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"s": rng.permutation(5000).astype(float), "w": rng.integers(0, 5, 5000)})
    out = ranking.running_totals(spark.createDataFrame(pdf), "s", ["w"], descending=True).toPandas()
    ref = pdf.sort_values("s", ascending=False)
    ref["cum"] = ref["w"].cumsum()
    merged = out.merge(ref, on="s")
    assert (merged["w_cum"] == merged["cum"]).all() and (out["w_total"] == pdf["w"].sum()).all()


def test_global_row_number_is_a_permutation_in_order(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"k": rng.permutation(20_000), "pad": ["x" * 20] * 20_000})
    ranked = ranking.global_row_number(spark.createDataFrame(pdf), [F.col("k").desc()], "rn").toPandas()
    assert sorted(ranked["rn"]) == list(range(1, 20_001))
    assert (ranked.sort_values("rn")["k"].to_numpy() == np.arange(19_999, -1, -1)).all()


def test_mode_prefers_smallest_on_tie(spark):
    df = spark.createDataFrame(pd.DataFrame({"v": [2.0, 2.0, 1.0, 1.0, 3.0]}))
    assert ranking.mode_from_counts(ranking.value_counts(df, "v"), "v").first()["mode"] == 1.0


def test_approx_quantiles_are_elements_within_rank_error(spark):
    rng = np.random.default_rng(11)
    vals = np.round(rng.gamma(2.0, size=50_000), 4)
    df = _frame(spark, vals.tolist())
    srt = np.sort(vals)
    for r in ranking.approx_quantiles(df, "v", [0.7, 0.9]).collect():
        assert r.value in set(vals.tolist())
        below = np.searchsorted(srt, r.value, side="left") / len(vals)
        upto = np.searchsorted(srt, r.value, side="right") / len(vals)
        assert below <= r.q + 0.001 and upto >= r.q - 0.001


def test_approx_cleaning_statistics_are_within_rank_error(spark, sf001):
    from lendlens.plans import scoring
    from lendlens.plans.tables import raw_population
    raw = raw_population(spark, sf001).toPandas()
    sets = {
        "median_age": (raw["age"][raw["age"].notna() & (raw["age"] != 0)], 0.5),
        "median_income": (raw["monthly_income"].dropna(), 0.5),
        "cap_debt_ratio": (raw["debt_ratio"].dropna(), 0.99),
        "cap_revolving_utilization": (raw["revolving_utilization"].dropna(), 0.99),
    }
    for c in ("times_30_59_days_late", "times_60_89_days_late", "times_90_days_late"):
        x = raw[c].dropna()
        sets[f"median_{c}"] = (x[~x.isin([96, 98])], 0.5)
    got = {r.statistic_name: r for r in scoring.approx_cleaning_statistics(spark, sf001).collect()}
    assert set(got) == set(sets)
    for name, (vals, q) in sets.items():
        srt = np.sort(vals.to_numpy(dtype=float))
        r = got[name]
        assert r.n_values == len(srt) and r.value in set(srt.tolist())
        assert np.searchsorted(srt, r.value, "left") / len(srt) <= q + 0.001
        assert np.searchsorted(srt, r.value, "right") / len(srt) >= q - 0.001


def test_top_k_with_a_hot_tied_score_keeps_exactly_k_rows(spark):
    from lendlens.operators.tiers import top_risk_decile
    rng = np.random.default_rng(9)
    n = 3000
    scores = np.round(rng.random(n), 3)
    scores[: n // 3] = 0.95  # a third of all rows share the score at the cut
    pdf = pd.DataFrame({"source_flag": np.where(rng.random(n) < 0.5, "train", "test"),
                        "id": np.arange(n), "default_proba": scores})
    got = top_risk_decile(spark.createDataFrame(pdf)).toPandas()
    ref = pdf.sort_values(["default_proba", "source_flag", "id"], ascending=[False, True, True]).head(
        max(1, int(np.ceil(0.1 * n))))
    assert list(got["rank"]) == list(range(1, len(ref) + 1))
    assert list(zip(got["source_flag"], got["id"])) == list(zip(ref["source_flag"], ref["id"]))
