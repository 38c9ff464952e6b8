"""Bootstrap intervals of model metrics."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext

from lendlens.operators import intervals, metrics


def scored(spark, n, rng):
    rows = [("train", i, int(rng.random() < 0.25)) for i in range(n)]
    both = [(*r, round(min(1.0, max(0.0, 0.3 * r[2] * k + rng.random() * 0.7)), 2), m) for m, k in (("first", 0.5), ("second", 1.5)) for r in rows]
    return spark.createDataFrame([*both, ("train", -1, None, 0.9, "first"), ("train", -2, 1, None, "second")],
                                 "source_flag string, id long, serious_dlq_2yrs int, default_proba double, model string")


@pytest.mark.parametrize("block_rows", [7, 8192])  # equal scores reach over several small blocks
def test_every_resample_is_measured_exactly(spark, monkeypatch, block_rows):
    monkeypatch.setattr(intervals, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(intervals, "SAMPLES_AT_ONCE", 3)
    rows = scored(spark, 120, np.random.default_rng(1))
    found = {(r.model, r["sample"]): r for r in intervals.resampled_metrics(rows, resamples=2).collect()}
    assert len(found) == 6
    keyed = rows.selectExpr("*", "xxhash64(42, source_flag, id) as key").where("default_proba is not null and serious_dlq_2yrs is not null").collect()
    for (model, sample), r in found.items():
        mine = [k for k in keyed if k.model == model]
        times = intervals.draws(np.array([k.key for k in mine]), np.array([sample]))[:, 0]
        assert sample or set(times) == {1}
        # copies get ids beside each other, so ties fall as in the resample
        drawn = [("train", k.id * 100 + c, k.serious_dlq_2yrs, k.default_proba) for k, n in zip(mine, times) for c in range(n)]
        expected = metrics.evaluate_classifier(spark.createDataFrame(
            drawn, "source_flag string, id long, serious_dlq_2yrs int, default_proba double"), model).first()
        for metric in intervals.METRICS:
            assert r[metric] == pytest.approx(expected[metric], abs=1e-9), (model, sample, metric)


def test_intervals_tell_models_apart(spark):
    rows = scored(spark, 6000, np.random.default_rng(2))
    found = {(r.metric, r.compared): r for r in intervals.compare_models(intervals.resampled_metrics(rows), "first", "second").collect()}
    assert len(found) == 12
    for metric in intervals.METRICS:
        first, second, gap = (found[metric, name] for name in ("first", "second", "second_minus_first"))
        assert gap.value == pytest.approx(second.value - first.value) and gap.lower > 0
        assert all(r.lower <= r.value <= r.upper for r in (first, second, gap))


def test_precision_varies_like_a_share_where_it_is_even(spark):
    rng = np.random.default_rng(4)
    scores = rng.random(6000)  # two in five default anywhere among the highest 30%, so the edge of the top tenth adds nothing
    rows = [("train", i, int(rng.random() < (0.4 if s > 0.7 else 0.1)), float(s), m) for i, s in enumerate(scores) for m in ("first", "second")]
    table = spark.createDataFrame(rows, "source_flag string, id long, serious_dlq_2yrs int, default_proba double, model string")
    found = intervals.compare_models(intervals.resampled_metrics(table), "first", "second")
    p = found.where("metric = 'precision_at_top_decile' and compared = 'first'").first()
    assert 0.85 <= (p.upper - p.lower) / (3.92 * math.sqrt(p.value * (1 - p.value) / 600)) <= 1.3


def test_draws_follow_a_poisson_distribution():
    n = intervals.draws(np.arange(4000), np.arange(1, 251))
    assert n.mean() == pytest.approx(1, abs=0.005) and n.var() == pytest.approx(1, abs=0.01)
    assert abs(np.corrcoef(n[:, 0], n[:, 1])[0, 1]) < 0.06 and abs(np.corrcoef(n[0], n[1])[0, 1]) < 0.25


def test_a_missing_class_gives_no_interval(spark):
    rows = spark.createDataFrame([("train", i, 0, 0.5, m) for i in range(5) for m in ("first", "second")],
                                 "source_flag string, id long, serious_dlq_2yrs int, default_proba double, model string")
    found = intervals.compare_models(intervals.resampled_metrics(rows, resamples=4), "first", "second").where("metric = 'roc_auc'").collect()
    assert [(r.value, r.lower, r.upper) for r in found] == [(None, None, None)] * 3


def test_blocks_are_spread_over_tasks(spark):
    def task(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"task": [TaskContext.get().partitionId()]})

    known = spark.range(20 * intervals.BLOCK_ROWS).selectExpr(
        "'boosted' as model", "id / 1e6 as score", "int(id % 9 = 0) as hit", "'train' as source_flag", "id", "xxhash64(id) as key")
    tasks = intervals._in_blocks(known).groupBy("model", "block").applyInPandas(task, "task int").collect()
    assert len(tasks) == 20 and len({r.task for r in tasks}) >= 4
