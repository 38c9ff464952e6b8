"""Queries that read scores several times compute each of them once."""

from __future__ import annotations

import functools

import pytest
from pyspark.sql import functions as F

from lendlens.operators import metrics, models
from lendlens.plans import modeling


@pytest.fixture()
def scored_rows(spark, monkeypatch):
    """Counts the rows that the boosted model scores, with a model of few trees."""
    counter, predict = spark.sparkContext.accumulator(0), models.predict_default_proba

    @F.udf("double")
    def counted(score):
        counter.add(1)
        return score

    def predict_and_count(*args, **kwargs):
        return predict(*args, **kwargs).withColumn("default_proba", counted("default_proba"))

    monkeypatch.setattr(models, "predict_default_proba", predict_and_count)
    monkeypatch.setattr(modeling, "boosted_model", functools.partial(modeling.boosted_model, params=models.BoostingParams(trees=3)))
    return counter


def test_population_is_scored_once(spark, sf0001, scratch, scored_rows):
    scored = modeling.score_population(spark, sf0001, scratch)
    assert scored.where(F.col("risk_tier") == "High").count() > 0
    assert scored_rows.value == scored.count()


def test_holdout_is_scored_once_by_each_model(spark, sf0001, scored_rows):
    rows = modeling.holdout_scores(spark, sf0001, modeling.split_rows(spark, sf0001))
    for name in ("logistic", "boosted"):
        assert metrics.evaluate_classifier(rows.where(F.col("model") == name), name).first().model == name
    assert scored_rows.value == rows.count()


def test_training_medians_are_found_once_for_both_models(spark, sf0001, tmp_path, monkeypatch, scored_rows):
    for name in ("borrower_train", "borrower_test"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")  # no model is stored for these
    found, fit = [], models.fit_median_imputer
    monkeypatch.setattr(models, "fit_median_imputer", lambda *args: found.append(fit(*args)) or found[-1])
    rows = modeling.holdout_scores(spark, str(tmp_path), modeling.split_rows(spark, str(tmp_path)))
    assert rows.select("model").distinct().count() == 2 and len(found) == 1
