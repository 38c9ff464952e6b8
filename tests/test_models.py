"""Model pieces against small exact computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.operators import models
from lendlens.operators.features import labeled
from lendlens.plans import modeling
from lendlens.schemas import MODEL_FEATURES


def _newton_logistic(x, y, w, iters=50):
    xa = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xa.shape[1])
    pen = np.eye(xa.shape[1])
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        g = xa.T @ (w * (p - y)) + pen @ beta
        h = xa.T @ (xa * (w * p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(h, g)
    return beta


def test_logistic_matches_penalised_newton_solution(spark, sf001):
    rows = labeled(modeling._standardized(spark, sf001)).toPandas()
    x = rows[list(MODEL_FEATURES)].to_numpy(dtype=float)
    y = rows["serious_dlq_2yrs"].to_numpy(dtype=float)
    n, pos = len(y), y.sum()
    w = np.where(y == 1, n / (2 * pos), n / (2 * (n - pos)))
    beta = _newton_logistic(x, y, w)
    got = dict(modeling.train_logistic(spark, sf001).collect())
    assert got["intercept"] == pytest.approx(beta[0], rel=1e-4, abs=1e-5)
    for i, f in enumerate(MODEL_FEATURES):
        assert got[f] == pytest.approx(beta[i + 1], rel=1e-4, abs=1e-5)


def test_split_quotas_follow_largest_remainder():
    assert models.holdout_quotas({0: 3914, 1: 286}) == {0: 783, 1: 57}
    assert models.holdout_quotas({0: 5, 1: 5}) == {0: 1, 1: 1}
    assert sum(models.holdout_quotas({0: 7, 1: 3, 2: 1}).values()) == 3


def test_split_is_exact_disjoint_and_reproducible(spark, sf001):
    a = modeling.stratified_split(spark, sf001)
    counts = {(r.split, r.serious_dlq_2yrs): r["count"] for r in a.groupBy("split", "serious_dlq_2yrs").count().collect()}
    n0 = counts[("holdout", 0)] + counts[("train", 0)]
    n1 = counts[("holdout", 1)] + counts[("train", 1)]
    quotas = models.holdout_quotas({0: n0, 1: n1})
    assert counts[("holdout", 0)] == quotas[0] and counts[("holdout", 1)] == quotas[1]
    b = modeling.stratified_split(spark, sf001)
    left = {(r.source_flag, r.id, r.split) for r in a.collect()}
    assert left == {(r.source_flag, r.id, r.split) for r in b.collect()}
    assert len(left) == n0 + n1


def test_imputer_and_standardizer_match_pandas(spark, sf001):
    rows = modeling.feature_rows(spark, sf001)
    lab = labeled(rows).toPandas()
    imputed = {r.id: r for r in modeling.impute_train_median(spark, sf001)
               .where(F.col("source_flag") == "train").collect()}
    med = lab[list(MODEL_FEATURES)].median()
    for _, r in lab.head(200).iterrows():
        for f in MODEL_FEATURES:
            want = r[f] if not np.isnan(r[f]) else med[f]
            assert imputed[r["id"]][f] == pytest.approx(want)
    std = {r.id: r for r in modeling.standardize_features(spark, sf001)
           .where(F.col("source_flag") == "train").collect()}
    filled = lab[list(MODEL_FEATURES)].fillna(med)
    mean, sd = filled.mean(), filled.std(ddof=0).replace(0, 1.0)
    for idx in range(0, len(lab), 97):
        r = lab.iloc[idx]
        for f in MODEL_FEATURES:
            assert std[r["id"]][f] == pytest.approx((filled.iloc[idx][f] - mean[f]) / sd[f], rel=1e-9, abs=1e-9)


def test_class_weights(spark, sf001):
    w = {r.serious_dlq_2yrs: r for r in modeling.class_weights(spark, sf001).collect()}
    n = w[0].n_class + w[1].n_class
    assert w[1].logistic_weight == pytest.approx(n / (2 * w[1].n_class))
    assert w[1].boosted_weight == pytest.approx(w[0].n_class / w[1].n_class) and w[0].boosted_weight == 1.0


def test_boosted_model_scores_probabilities_and_ranks_features(spark, sf001):
    holdout = modeling.train_boosted_trees(spark, sf001)
    stats = holdout.agg(F.min("default_proba"), F.max("default_proba"), F.count("*")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    imp = modeling.feature_importance(spark, sf001).collect()
    assert len(imp) == 14 and sum(r.importance for r in imp) == pytest.approx(1.0)
    assert sorted(r["rank"] for r in imp) == list(range(1, 15))
    watch = modeling.feature_watchlist(spark, sf001).collect()
    assert all(r.in_top_10 == (r["rank"] <= 10) for r in watch)


def test_training_job_metric_laws(spark, sf001, scratch):
    from lendlens.plans import jobs
    out = {r.model: r for r in jobs.training_job(spark, sf001, folder=scratch).collect()}
    assert set(out) == {"logistic", "boosted"}
    holdout = modeling.split_rows(spark, sf001).where(F.col("split") == "holdout").count()
    for r in out.values():
        assert r.top_decile_n == max(1, -(-holdout // 10))
        assert 0.5 <= r.roc_auc <= 1.0 and 0.0 <= r.pr_auc <= 1.0
    boosted_scores = modeling.train_boosted_trees(spark, sf001)
    assert out["boosted"].pr_curve_points == boosted_scores.select("default_proba").distinct().count() + 1
