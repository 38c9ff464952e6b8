"""Outreach plans within limits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.operators import outreach
from lendlens.operators.economics import Policy
from lendlens.plans import scoring

OPTIONS = [Policy(), Policy(success_rate=0.12, cost_per_attempt=2.5, attempts=3, name="cheap"), Policy(success_rate=0.24, attempts=3, name="three")]


def check_plan(plan, people, policies):
    """The plan keeps every rule and comes near the least bound that prices on the limits give."""
    by_name = {p.name: p for p in policies}
    high = {(r.source_flag, r.id) for r in people if r.risk_tier == "High"}
    loss = {(r.source_flag, r.id): r.loss for r in people}
    keys = [(r.source_flag, r.id) for r in plan]
    assert len(set(keys)) == len(keys) and high <= set(keys)
    assert {r.risk_tier for r in plan} <= {"High", "Medium"}
    assert sum(r.attempts for r in plan) <= 4 * len(high) and sum(r.cost for r in plan) <= 45 * len(high)
    for r in plan:
        p = by_name[r.scenario_name]
        assert (r.attempts, r.cost) == (p.attempts, p.attempts * p.cost_per_attempt)
        assert r.expected_benefit == pytest.approx(p.success_rate * p.loss_given_default * loss[r.source_flag, r.id] - r.cost)
    rows = [r for r in people if r.risk_tier in ("High", "Medium")]
    value = np.array([[p.success_rate * p.loss_given_default * r.loss - p.attempts * p.cost_per_attempt for p in policies] +
                      [-np.inf if r.risk_tier == "High" else 0] for r in rows])
    attempts = np.array([*[p.attempts for p in policies], 0])
    cost = np.array([*[p.attempts * p.cost_per_attempt for p in policies], 0])
    top = max(value.max(), 1)
    grid = np.r_[0, np.geomspace(top * 1e-5, top, 60)]
    bound = min(len(high) * (4 * a + 45 * c) + (value - a * attempts - c * cost).max(axis=1).sum() for a in grid for c in grid / 10)
    return sum(r.expected_benefit for r in plan), bound


def test_plan_keeps_limits_and_is_near_the_best(spark, sf001):
    plan = scoring.outreach_within_limits(spark, sf001).collect()
    own = F.when(F.col("debt_ratio") < 5, F.col("debt_ratio") * F.col("monthly_income") * 6)
    people = scoring.tiered(spark, sf001).select("source_flag", "id", "risk_tier", (F.col("default_proba") * F.coalesce(
        own, F.lit(scoring.balance(spark, sf001)))).alias("loss")).collect()
    policies = [outreach.Policy(), Policy(0.12, 1.0, 2.5, 3, 0.7, "cheap_digital"), Policy(0.24, 1.0, 15.0, 3, 0.7, "three_attempts")]
    total, bound = check_plan(plan, people, policies)
    assert len(plan) > 1000 and 0.99 * bound <= total <= bound * (1 + 1e-9)


@pytest.mark.parametrize("n, alike", [(1, False), (7, False), (300, True), (300, False)])
def test_equal_borrowers_and_small_groups(spark, n, alike):
    rows = [("train", i, "High" if i % 3 == 0 else "Medium" if i % 3 == 1 else "Low", 0.5, 0.5, 1000.0 if alike else 50.0 * (i % 83)) for i in range(n)]
    table = spark.createDataFrame(rows, "source_flag string, id long, risk_tier string, default_proba double, debt_ratio double, monthly_income double")
    people = table.withColumn("loss", F.expr("default_proba * debt_ratio * monthly_income * 6")).collect()
    total, bound = check_plan(outreach.plan_outreach(table, None, OPTIONS).collect(), people, OPTIONS)
    assert total <= bound + 1e-6 and (n < 300 or total >= 0.97 * bound)


def test_unknown_balance_and_no_borrowers(spark):
    schema = "source_flag string, id long, risk_tier string, default_proba double, debt_ratio double, monthly_income double"
    table = spark.createDataFrame([("train", 1, "High", 0.5, None, None), ("train", 2, None, None, 0.1, 5.0)], schema)
    assert [(r.id, r.expected_benefit) for r in outreach.plan_outreach(table, None, OPTIONS).collect()] == [(1, None)]
    assert outreach.plan_outreach(table.where("false"), 100.0, OPTIONS).collect() == []


def test_contacts_that_cannot_fit_are_refused(spark):
    table = spark.createDataFrame([("train", 1, "High", 0.5, 0.1, 9.0)], "source_flag string, id long, risk_tier string, "
                                  "default_proba double, debt_ratio double, monthly_income double")
    with pytest.raises(ValueError, match="exceed the limits"):
        outreach.plan_outreach(table, None, [Policy(attempts=5)])
