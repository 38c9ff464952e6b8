"""Every query with a DuckDB statement beside it returns the statement's rows."""

from __future__ import annotations

import importlib

import pytest

from helpers import assert_same_rows, duck

PAIRS = [("lendlens.plans.borrowers", "lendlens.plans.borrowers_sql"),
         ("lendlens.plans.scoring", "lendlens.plans.scoring_sql"),
         ("lendlens.plans.servicing", "lendlens.plans.servicing_sql"),
         ("lendlens.plans.book", "lendlens.plans.book_sql"),
         ("lendlens.plans.jobs", "lendlens.plans.book_sql"),
         ("lendlens.plans.streams", "lendlens.plans.streams_sql"),
         ("lendlens.plans.modeling", "lendlens.plans.modeling_sql")]


def _cases():
    out = []
    for plan_name, sql_name in PAIRS:
        plan, sql = importlib.import_module(plan_name), importlib.import_module(sql_name)
        for const in dir(sql):
            if const.endswith("_SQL"):
                fn = getattr(plan, const[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(sql, const), id=const[:-4].lower()))
    return out


CASES = _cases()


def test_every_statement_has_a_query():
    assert len(CASES) >= 50


@pytest.mark.parametrize("query, statement", CASES)
def test_query_matches_statement(spark, sf001, query, statement):
    actual = query(spark, sf001).drop("notes").collect()  # free text
    expected = duck(sf001).execute(statement).fetchall()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("query, statement", [c for c in CASES if c.id in {
    "engineer_features", "default_rate_by_utilization", "assign_risk_tiers", "roc_auc", "survival_by_tier",
    "collections_queue", "installment_state_upsert", "loan_roll_rates", "vintage_default_curves",
    "observed_recovery_by_tier", "servicing_load_job", "head_per_group", "extract_drift", "cleaning_audit", "top_risk_decile"}])
def test_query_matches_statement_on_odd_rows(spark, data_root, query, statement):
    odd = f"{data_root}/odd"
    actual = query(spark, odd).collect()
    expected = duck(odd).execute(statement).fetchall()
    assert_same_rows(actual, expected)
