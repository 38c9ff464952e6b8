"""Training on the lender's own loan outcomes."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lendlens.operators import metrics, models
from lendlens.operators.servicing import SERVICING_CUTOFF
from lendlens.plans import jobs
from lendlens.schemas import MODEL_FEATURES
from lendlens.sources import stages

FEATURES = "source_flag string, id long, " + ", ".join(f"{f} double" for f in MODEL_FEATURES)
LOANS = "loan_id long, source_flag string, borrower_id long, principal double, n_installments int, period_days int, originated_at timestamp"
DURATIONS = "loan_id long, event int, duration_months int"


def test_outcomes_are_those_of_the_first_twelve_months(spark):
    def day(n):
        return SERVICING_CUTOFF - timedelta(days=n)

    old = datetime(2024, 3, 1, tzinfo=timezone.utc)
    loans = [(1, "train", 1, 10.0, 4, 14, old), (2, "train", 1, 10.0, 4, 14, old), (3, "test", 1, 10.0, 4, 14, day(360)),
             (4, "test", 9, 10.0, 4, 14, day(360) + timedelta(seconds=1)), (5, "train", 1, 10.0, 4, 14, old)]
    durations = spark.createDataFrame([(1, 1, 11), (2, 1, 12), (3, 1, 3), (4, 1, 3)], DURATIONS)
    people = spark.createDataFrame([(s, 1, *[float(i)] * len(MODEL_FEATURES)) for i, s in enumerate(("train", "test"))], FEATURES)
    rows = {r.loan_id: r for r in jobs.loan_outcomes(spark.createDataFrame(loans, LOANS), durations, people).collect()}
    assert {i: (r.side, r.defaulted) for i, r in rows.items()} == {
        1: ("train", 1), 2: ("train", 0), 3: ("holdout", 1), 4: ("young", None), 5: ("train", 0)}
    assert (rows[1].age, rows[3].age, rows[4].age) == (0.0, 1.0, None)


def test_model_ranks_held_out_loans_without_seeing_their_outcomes(spark, scratch):
    rng, rows = random.Random(4), []
    for i in range(900):
        side, size = ("train", "holdout", "young")[i % 3], rng.random()
        rows.append((i, size, 4.0, 14.0, *[None] * (len(MODEL_FEATURES) - 1), rng.random(), side,
                     None if side == "young" else int(rng.random() < size)))
    schema = ", ".join(f"{c} double" for c in (*jobs.LOAN_TERMS, *MODEL_FEATURES))
    outcomes = spark.createDataFrame(rows, f"loan_id long, {schema}, side string, defaulted int").fillna(0.0, list(MODEL_FEATURES))
    few = models.BoostingParams(trees=5, depth=2)
    found = jobs.train_on_outcomes(outcomes, f"{scratch}/a", few)
    assert found.count() == 300 and metrics.roc_auc(found, label_col="defaulted").first().roc_auc > 0.7
    other = outcomes.withColumn("defaulted", F.when(F.col("side") == "holdout", 1 - F.col("defaulted")).otherwise(F.col("defaulted")))
    again = jobs.train_on_outcomes(other, f"{scratch}/b", few)
    assert sorted((r.loan_id, r.default_proba) for r in found.collect()) == sorted((r.loan_id, r.default_proba) for r in again.collect())
    young = stages.read_table(spark, f"{scratch}/a/scored_loans").where("side = 'young'")
    assert young.where("default_proba between 0 and 1").count() == 300
    assert stages.read_table(spark, f"{scratch}/a/holdout_metrics").count() == 1
    assert stages.latest_version(spark, f"{scratch}/a/model")
    with pytest.raises(ValueError):
        jobs.train_on_outcomes(outcomes.where("defaulted = 0"), f"{scratch}/c", few)
