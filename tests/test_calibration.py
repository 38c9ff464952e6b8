"""Isotonic calibration and the collections benefit on calibrated scores."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.operators import calibration, economics
from lendlens.plans import jobs, scoring
from lendlens.sources import stages


def isotonic(scores, labels):
    """The curve's value at each distinct score by the min-max formula over all runs of scores."""
    xs = sorted(set(scores))
    n = [sum(s == x for s in scores) for x in xs]
    y = [sum(v for s, v in zip(scores, labels) if s == x) for x in xs]
    below, hits = np.concatenate([[0], np.cumsum(n)]), np.concatenate([[0], np.cumsum(y)])
    return {x: max(min((hits[j] - hits[i]) / (below[j] - below[i]) for j in range(k + 1, len(xs) + 1)) for i in range(k + 1))
            for k, x in enumerate(xs)}


@pytest.mark.parametrize("rows, ranges_joined", [(400, 2), (400, 32), (3, 2), (1, 32)])
def test_curve_is_the_isotonic_regression(spark, monkeypatch, rows, ranges_joined):
    monkeypatch.setattr(calibration, "RANGES_JOINED", ranges_joined)
    rng = random.Random(rows)
    data = [(s := rng.randrange(60) / 60, int(rng.random() < s)) for _ in range(rows)]
    table = spark.createDataFrame([*data, (None, 1), (0.5, None)], "default_proba double, serious_dlq_2yrs int")
    curve = calibration.fit_calibration(table.repartition(5))
    expected = isotonic(*zip(*data))
    asked = [*expected, -1.0, 2.0, None, 0.3217]
    found = spark.createDataFrame([(x,) for x in asked], "x double").select("x", curve.apply(F.col("x")).alias("y")).collect()
    xs = sorted(expected)
    for r in found:
        assert r.y is None if r.x is None else r.y == pytest.approx(np.interp(r.x, xs, [expected[x] for x in xs]), abs=1e-12)
    assert calibration.CalibrationCurve.from_frame(curve.to_frame(spark)) == curve


def test_no_labels_give_no_calibrated_score(spark):
    curve = calibration.fit_calibration(spark.createDataFrame([(0.5, None)], "default_proba double, serious_dlq_2yrs int"))
    assert spark.range(1).select(curve.apply(F.lit(0.5)).alias("y")).first().y is None


def test_benefit_uses_calibrated_scores(spark, sf001, scratch):
    found = {r.risk_tier: r for r in jobs.calibrated_benefit_job(spark, sf001, scratch).collect()}
    stored = stages.read_table(spark, f"{scratch}/calibrated_borrowers")
    labeled = stored.where("serious_dlq_2yrs is not null").agg(F.avg("calibrated_proba"), F.avg("serious_dlq_2yrs")).first()
    assert labeled[0] == pytest.approx(labeled[1])
    ordered = [r.calibrated_proba for r in stored.orderBy("default_proba").collect()]
    assert ordered == sorted(ordered) and stages.read_table(spark, f"{scratch}/calibration_curve").count() > 2
    policy, plain = economics.Policy(), {r.risk_tier: r for r in scoring.net_benefit_by_tier(spark, sf001).collect()}
    at_risk = scoring.balance(spark, sf001)
    for tier, r in found.items():
        assert (r.borrowers, r.mean_score) == (plain[tier].borrowers, pytest.approx(plain[tier].mean_default_proba))
        assert r.net_benefit == pytest.approx(r.borrowers * (
            r.mean_calibrated * policy.success_rate * policy.loss_given_default * at_risk - policy.attempts * policy.cost_per_attempt))
    assert list(found) == ["Low", "Medium", "High"]
