"""Hand-checkable cases for each cleaning, feature, report and metric rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens.operators import cleaning, features, metrics, reports, survival, tiers
from lendlens.operators.ranking import join_on_keys
from lendlens.schemas import EXTRACT_COLUMNS, EXTRACT_SCHEMA


def raw_rows(spark, rows):
    """Extract rows from dicts (missing columns NULL), tagged by their 'source_flag'."""
    data = []
    for r in rows:
        data.append(tuple(r.get(c) for c in EXTRACT_COLUMNS) + (r.get("source_flag", "train"),))
    schema = T.StructType(EXTRACT_SCHEMA.fields + [T.StructField("source_flag", T.StringType())])
    return spark.createDataFrame(data, schema)


def test_key_violations_flags_only_repeats_within_a_source(spark):
    raw = raw_rows(spark, [{"id": 1}, {"id": 1, "source_flag": "test"}, {"id": 2}, {"id": 2}])
    out = reports.key_violations(raw).collect()
    assert [(r.source_flag, r.id, r.occurrences, r.reason) for r in out] == [("train", 2, 2, "duplicate_key")]


def test_zero_age_becomes_median_of_valid_ages(spark):
    raw = raw_rows(spark, [{"id": 1, "age": 0}, {"id": 2, "age": 30}, {"id": 3, "age": 41}, {"id": 4}])
    out = {r.id: r.age_clean for r in cleaning.impute_invalid_age(raw).collect()}
    assert out == {1: 35.5, 2: 30.0, 3: 41.0, 4: None}


def test_age_bands_are_left_closed(spark):
    from lendlens.functions.bands import age_band
    df = spark.createDataFrame([(29,), (30,), (45,), (60,), (None,)], "age int")
    assert [r[0] for r in df.select(age_band(F.col("age"))).collect()] == [
        "under_30", "30_44", "45_59", "60_plus", None]


def test_income_filled_from_band_median_then_global(spark):
    raw = raw_rows(spark, [{"id": 1, "age": 25, "monthly_income": 0.0}, {"id": 2, "age": 26, "monthly_income": 100.0},
                           {"id": 3, "age": 27}, {"id": 4, "age": 50, "monthly_income": 900.0}, {"id": 5, "age": 70}])
    out = {r.id: r.income_clean for r in cleaning.impute_group_median(raw).collect()}
    assert out[3] == 50.0 and out[5] == 100.0 and out[1] == 0.0


def test_mode_prefers_smallest_value_on_a_tie(spark):
    raw = raw_rows(spark, [{"id": i, "num_dependents": v} for i, v in enumerate([3.0, 3.0, 1.0, 1.0, None])])
    out = {r.id: r.dependents_clean for r in cleaning.impute_mode(raw).collect()}
    assert out[4] == 1.0


def test_cap_interpolates_the_99th_percentile_and_keeps_null(spark):
    raw = raw_rows(spark, [{"id": i, "debt_ratio": v} for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0, None])])
    out = {r.id: r.debt_ratio for r in cleaning.cap_at_quantile(raw).collect()}
    assert out[4] == pytest.approx(96.16) and out[5] is None and out[0] == 1.0


def test_sentinel_codes_become_median_and_are_flagged(spark):
    vals = [0, 1, 2, 96, 98, 97]
    raw = raw_rows(spark, [{"id": i, "times_30_59_days_late": v} for i, v in enumerate(vals)])
    out = {r.id: r for r in cleaning.replace_sentinels(raw).collect()}
    assert out[3].times_30_59_days_late == 1.5 and out[4].times_30_59_days_late == 1.5
    assert out[5].times_30_59_days_late == 97.0
    assert [out[i].late_payment_code_artifact for i in range(6)] == [0, 0, 0, 1, 1, 0]


def test_ratio_is_null_for_zero_income_and_bands_follow_thresholds(spark):
    rows = [{"id": 1, "debt_ratio": 0.5, "monthly_income": 0.0, "revolving_utilization": 0.2999},
            {"id": 2, "debt_ratio": 0.5, "monthly_income": 10.0, "revolving_utilization": 0.30},
            {"id": 3, "revolving_utilization": 0.70}, {"id": 4}]
    raw = raw_rows(spark, rows)
    model = cleaning.CleaningModel({f: None for f in cleaning.STAT_FIELDS} | {"income_band_medians": {}})
    b = {r.id: r for r in features.engineer_features(model.transform(raw)).collect()}
    assert b[1].payment_to_income_ratio is None and b[2].payment_to_income_ratio == pytest.approx(0.5)
    assert [b[i].revolving_utilization_bucket for i in (1, 2, 3, 4)] == [
        "Low (<30%)", "Medium (30-70%)", "High (>70%)", None]


def _borrowers(spark, rows):
    cols = "source_flag string, id long, serious_dlq_2yrs int, prior_delinquency_count double, age double, " \
           "revolving_utilization_bucket string, payment_to_income_ratio double"
    return spark.createDataFrame(rows, cols)


def test_null_delinquency_falls_in_top_bucket_and_age_decades_floor(spark):
    b = _borrowers(spark, [("train", 1, 1, None, 47.0, None, None), ("train", 2, 0, 0.5, 47.0, None, None),
                           ("train", 3, 0, 2.0, 52.0, None, None)])
    buckets = {r[0]: r[1] for r in reports.default_rate_by_delinquency(b).collect()}
    assert buckets == {"6+": 2, "1-2": 1}
    decades = {r[0]: r[1] for r in reports.default_rate_by_age_decade(b).collect()}
    assert decades == {40: 2, 50: 1}


def test_ranking_metrics_on_tied_scores(spark):
    scores = [.9, .8, .8, .6, .4, .4, .2, .1]
    labels = [1, 1, 0, 0, 1, 0, 0, 0]
    df = spark.createDataFrame([(i, s, y) for i, (s, y) in enumerate(zip(scores, labels))],
                               "id long, default_proba double, serious_dlq_2yrs int")
    m = metrics.ranking_metrics(df).first()
    assert m.roc_auc == pytest.approx(0.8) and m.average_precision == pytest.approx(13 / 18)
    assert m.pr_curve_points == 7
    top = metrics.top_decile_metrics(df).first()
    assert (top.top_decile_n, top.precision_at_top_decile) == (1, 1.0)
    assert top.recall_at_top_decile == pytest.approx(1 / 3)
    assert metrics.precision_recall_curve(df).count() == 7


def test_tiers_cut_at_interpolated_percentiles(spark):
    df = spark.createDataFrame([(i, i / 10) for i in range(1, 11)], "id long, default_proba double")
    cut = tiers.fit_tier_cutoffs(df)
    assert cut.p70 == pytest.approx(0.73) and cut.p90 == pytest.approx(0.91)
    counts = {r.risk_tier: r["count"] for r in tiers.tier_distribution(tiers.assign_risk_tiers(df, cut)).collect()}
    assert counts == {"Low": 7, "Medium": 2, "High": 1}


def test_equal_scores_are_all_high(spark):
    df = spark.createDataFrame([(i, 0.3) for i in range(5)], "id long, default_proba double")
    assert {r.risk_tier for r in tiers.assign_risk_tiers(df).collect()} == {"High"}


def test_constructed_durations(spark):
    rows = [("train", 1, 1, 0.0, "Low (<30%)"), ("train", 2, 1, 3.0, "Medium (30-70%)"),
            ("train", 3, 1, 10.0, "High (>70%)"), ("train", 4, 0, 10.0, "High (>70%)")]
    df = spark.createDataFrame(rows, "source_flag string, id long, serious_dlq_2yrs int, "
                                     "prior_delinquency_count double, revolving_utilization_bucket string")
    out = {r.id: r.duration_months for r in survival.construct_duration(df.withColumn("risk_tier", F.lit("Low")))
           .collect()}
    assert out == {1: 23, 2: 14, 3: 1, 4: 24}


def test_kaplan_meier_steps(spark):
    df = spark.createDataFrame([(2, 1), (3, 0), (4, 1), (4, 1), (5, 0)], "duration_months int, event int")
    s = {r.time_months: r.survival_probability for r in survival.kaplan_meier(df, horizon=6).collect()}
    assert s[1] == 1.0 and s[2] == pytest.approx(0.8) and s[3] == pytest.approx(0.8)
    assert s[4] == pytest.approx(4 / 15) and s[6] == pytest.approx(4 / 15)


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    right = spark.createDataFrame([(None, 10), ("a", 20)], "k string, w int")
    assert sorted(r.w for r in join_on_keys(left, right, ["k"]).collect()) == [10, 20]


def test_zero_age_rows_join_the_band_of_the_age_median(spark):
    # valid ages 20, 35, 40, 40: median 37.5, so the zero age is repaired into 30_44 and its income counts there
    rows = [{"id": 1, "age": 0, "monthly_income": 1000.0}, {"id": 2, "age": 20, "monthly_income": 10.0},
            {"id": 3, "age": 40, "monthly_income": 20.0}, {"id": 4, "age": 40, "monthly_income": 30.0},
            {"id": 5, "age": 35}]
    model = cleaning.fit_cleaning(raw_rows(spark, rows))
    assert model.values["age_median"] == 37.5
    assert model.values["income_band_medians"]["30_44"] == 30.0
    assert model.values["income_band_medians"]["under_30"] == 10.0
    out = {r.id: r.income_clean for r in cleaning.impute_group_median(raw_rows(spark, rows)).collect()}
    assert out[5] == 30.0


def test_csv_numbers_with_decimal_points_are_kept_and_bad_ones_reported(spark, tmp_path):
    from lendlens.sources.extracts import read_raw_csv

    # made-up extract rows
    good = tmp_path / "good.csv"
    good.write_text(",age,MonthlyIncome\n1,45.0,5000\n2,NA,\n9007199254740993,30,1e3\n")
    rows = {r.id: (r.age, r.monthly_income) for r in read_raw_csv(spark, str(good)).collect()}
    assert rows == {1: (45, 5000.0), 2: (None, None), 9007199254740993: (30, 1000.0)}
    bad = tmp_path / "bad.csv"
    bad.write_text(",age,MonthlyIncome\n1,forty,5000\n")
    with pytest.raises(Exception, match="malformed number in age: forty"):
        read_raw_csv(spark, str(bad)).collect()


def test_roc_auc_without_scored_rows_counts_zero(spark):
    from lendlens.operators.metrics import roc_auc

    rows = spark.createDataFrame([], "default_proba double, serious_dlq_2yrs int")
    assert tuple(roc_auc(rows).first()) == (None, 0, 0)
