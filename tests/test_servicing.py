"""Servicing operators on hand-made events, and the Cox fit against numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from lendlens.operators import servicing, survival
from lendlens.plans import scoring
from lendlens.schemas import REPAYMENTS_SCHEMA

UTC = dt.timezone.utc


def _t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, tzinfo=UTC)


def _events(spark, rows):
    # (event_id, loan_id, installment_no, status, paid_day, received_day); made-up servicer events
    data = [(e, loan, k, None, _t(1), _t(p) if p else None, 100.0, 100.0 if p else None, s, "card", _t(r), None)
            for e, loan, k, s, p, r in rows]
    return spark.createDataFrame(data, REPAYMENTS_SCHEMA)


def test_latest_arrival_wins_and_merges_commute(spark):
    e1 = _events(spark, [(1, 10, 1, "paid", 3, 3), (2, 10, 2, "missed", None, 3)])
    e2 = _events(spark, [(3, 10, 1, "reversed", None, 9), (4, 10, 2, "paid", 12, 12)])
    loans = spark.createDataFrame([(10,)], "loan_id long")
    v1 = servicing.valid_events(servicing.distinct_events(e1), loans)
    v2 = servicing.valid_events(servicing.distinct_events(e2), loans)
    all_at_once = servicing.merge_installment_state(None, v1.unionByName(v2))
    forward = servicing.merge_installment_state(servicing.merge_installment_state(None, v1), v2)
    backward = servicing.merge_installment_state(servicing.merge_installment_state(None, v2), v1)
    again = servicing.merge_installment_state(all_at_once, v1.unionByName(v2))
    expected = all_at_once.collect()
    for other in (forward, backward, again):
        assert_same_rows(other.collect(), expected)
    state = {r.installment_no: r for r in expected}
    assert state[1].status == "reversed" and state[1].last_event_id == 3
    assert state[2].status == "paid"


def test_copies_and_bad_rows_are_handled(spark):
    ev = _events(spark, [(1, 10, 1, " Paid ", 3, 3), (1, 10, 1, " Paid ", 3, 3), (2, 99, 1, "paid", 3, 3),
                         (3, 10, 2, None, None, 4), (4, 10, 3, "bounced", None, 4)])
    loans = spark.createDataFrame([(10,)], "loan_id long")
    distinct = servicing.distinct_events(ev)
    assert distinct.count() == 4 and distinct.where(F.col("event_id") == 1).first().status == "paid"
    reasons = sorted((r.event_id, r.reason) for r in servicing.validation_failures(distinct, loans).collect())
    assert reasons == [(2, "unknown_loan"), (3, "bad_status"), (4, "bad_status")]


def _efron_newton_numpy(t, e, x, iters=30):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        w = np.exp(x @ beta)
        g = np.zeros_like(beta)
        h = np.zeros((len(beta), len(beta)))
        for time in np.unique(t[e == 1]):
            risk = t >= time
            dead = (t == time) & (e == 1)
            d = dead.sum()
            r0, r1 = w[risk].sum(), (w[risk, None] * x[risk]).sum(0)
            r2 = (w[risk, None, None] * x[risk, :, None] * x[risk, None, :]).sum(0)
            d0, d1 = w[dead].sum(), (w[dead, None] * x[dead]).sum(0)
            d2 = (w[dead, None, None] * x[dead, :, None] * x[dead, None, :]).sum(0)
            g += x[dead].sum(0)
            for k in range(d):
                f = k / d
                a0, a1, a2 = r0 - f * d0, r1 - f * d1, r2 - f * d2
                m = a1 / a0
                g -= m
                h -= a2 / a0 - np.outer(m, m)
        beta -= np.linalg.solve(h, g)
    return beta


def test_cox_matches_numpy_efron(spark, sf001):
    got = {r.covariate: r.coefficient for r in scoring.cox_hazards(spark, sf001).collect()}
    t = scoring.tiered(spark, sf001)
    rows = (survival.construct_duration(t)
            .join(t.select("source_flag", "id", "prior_delinquency_count", "revolving_utilization", "age"),
                  ["source_flag", "id"]).dropna().toPandas())
    x = rows[["prior_delinquency_count", "revolving_utilization", "age"]].to_numpy(float)
    beta = _efron_newton_numpy(rows["duration_months"].to_numpy(float), rows["event"].to_numpy(int), x)
    for name, b in zip(["prior_delinquency_count", "revolving_utilization", "age"], beta):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-8)


def test_state_table_merge_is_idempotent_and_quarantine_is_written(spark, sf001, scratch):
    from lendlens.plans import servicing as plans
    from lendlens.sources import stages
    first = plans.installment_state_upsert(spark, sf001, folder=scratch).collect()
    second = plans.installment_state_upsert(spark, sf001, folder=scratch).collect()
    assert_same_rows(second, first)
    assert stages.latest_version(spark, f"{scratch}/state") is not None
    q = plans.repayment_validation(spark, sf001, folder=scratch)
    stored = stages.read_table(spark, f"{scratch}/quarantine")
    assert stored.count() == q.count() and "loan_id" in stored.columns
