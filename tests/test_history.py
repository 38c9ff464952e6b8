"""Installment history, survival comparison and loss provisions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from lendlens.operators import book, servicing, survival
from lendlens.plans import book as book_plans
from lendlens.plans import servicing as plans
from lendlens.sources import stages


def test_history_in_any_order_of_loading_is_the_same(spark, sf001, scratch):
    whole = plans.installment_history(spark, sf001, f"{scratch}/whole")
    assert_same_rows(whole.collect(), plans.installment_history(spark, sf001, f"{scratch}/whole").collect())
    expected = duck(sf001).execute("""
        WITH counting AS (
          SELECT DISTINCT ON (loan_id, installment_no, received_at) *, lower(trim(status)) AS s
          FROM repayments SEMI JOIN loans USING (loan_id)
          WHERE lower(trim(status)) IN ('paid', 'partial', 'missed', 'reversed')
          ORDER BY loan_id, installment_no, received_at, event_id DESC)
        SELECT loan_id, installment_no, event_id, s, amount_due, amount_paid,
               epoch_us(lead(received_at) OVER (PARTITION BY loan_id, installment_no ORDER BY received_at)) FROM counting""").fetchall()
    assert_same_rows(whole.select("loan_id", "installment_no", "event_id", "status", "amount_due", "amount_paid",
                                  F.unix_micros("valid_to")).collect(), expected)
    events = servicing.normalized_events(spark.read.parquet(f"{sf001}/repayments.parquet"))
    valid, history = servicing.valid_events(events, spark.read.parquet(f"{sf001}/loans.parquet")), None
    for part in (2, 0, 1):  # later events first
        history = servicing.merge_installment_history(history, valid.where(F.col("event_id") % 3 == part))
    assert_same_rows(history.collect(), whole.collect())
    now = whole.where("valid_to is null").select("loan_id", "installment_no", "status", F.col("event_id"))
    assert_same_rows(now.collect(), plans.state(spark, sf001).select("loan_id", "installment_no", "status", "last_event_id").collect())


def test_log_rank_against_the_textbook_sums(spark):
    rows = [("High", 1, 1), ("High", 2, 1), ("High", 2, 0), ("High", 5, 0), ("Low", 2, 1), ("Low", 4, 0), ("Low", 6, 1), ("Medium", 9, 0)]
    counts = spark.createDataFrame(rows, "risk_tier string, duration_months int, event int").groupBy("risk_tier", "duration_months").agg(
        F.count("*").alias("loans"), F.sum("event").alias("defaults"))
    found = {(r.tier_a, r.tier_b): r for r in survival.log_rank(counts).collect()}
    assert set(found) == {("High", "Low"), ("High", "Medium"), ("Medium", "Low")}
    for (a, b), r in found.items():
        pair, expected, spread = [x for x in rows if x[0] in (a, b)], 0.0, 0.0
        for month in {m for _, m, event in pair if event}:
            at_risk = [x for x in pair if x[1] >= month]
            n, n_a, e = len(at_risk), sum(x[0] == a for x in at_risk), sum(m == month and event for _, m, event in pair)
            expected += e * n_a / n
            spread += e * n_a / n * (1 - n_a / n) * (n - e) / (n - 1) if n > 1 else 0
        assert (r.defaults_a, r.expected_a) == (sum(x[2] for x in pair if x[0] == a), pytest.approx(expected))
        chi = (r.defaults_a - expected) ** 2 / spread
        assert (r.chi_square, r.p_value) == (pytest.approx(chi), pytest.approx(math.erfc(math.sqrt(chi / 2))))
    curve = {(r.risk_tier, r.duration_months): (r.survival, r.standard_error) for r in survival.survival_with_errors(counts).collect()}
    assert curve["High", 2] == (pytest.approx(0.5), pytest.approx(0.5 * math.sqrt(1 / 12 + 1 / 6)))
    assert curve["Low", 6] == (0, None)


def test_provisions_cover_every_open_loan(spark, sf001, scratch):
    rows = book_plans.loss_provision_job(spark, sf001, scratch).collect()
    end = servicing.SERVICING_CUTOFF
    states = book.loan_states(plans.state(spark, sf001), spark.read.parquet(f"{sf001}/loans.parquet"),
                              book.month_ends(end.replace(year=end.year - 1), end)).toPandas()
    by_loan = {loan: dict(zip(s["month_end"], s["to_state"])) for loan, s in states.groupby("loan_id")}
    plan = {r.loan_id: r.n_installments for r in spark.read.parquet(f"{sf001}/loans.parquet").collect()}
    before, now = end.replace(year=end.year - 1).date(), end.date()
    assert sum(r.loans for r in rows) == sum(s[now] != "paid_off" for s in by_loan.values()) > 0
    for r in rows:
        alike = [s for loan, s in by_loan.items() if plan[loan] == r.n_installments and s.get(before) == r.state]
        rate = sum("90+" in s.values() for s in alike) / len(alike) if alike else None
        assert r.observed_loans == len(alike) and r.default_rate == (pytest.approx(rate) if alike else None)
        assert r.provision == (pytest.approx(r.balance * rate * 0.7) if alike else None)
        assert r.state != "90+" or r.default_rate in (1, None)
    stored = stages.read_table(spark, f"{scratch}/provisions")
    paid = duck(sf001).execute("SELECT sum(principal) FROM loans").fetchone()[0]
    assert 0 < stored.agg(F.sum("balance")).first()[0] < paid and stored.where("balance < 0").isEmpty()
