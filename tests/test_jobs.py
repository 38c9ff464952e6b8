"""End-to-end jobs: key checks, stage reuse, dashboard files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from lendlens.operators import economics, tiers
from lendlens.plans import borrowers as borrower_plans
from lendlens.plans import jobs, scoring
from lendlens.sources import stages
from lendlens.sources.extracts import read_raw_csv


def test_etl_job_writes_the_borrowers_table_and_reports(spark, sf001, scratch):
    out = jobs.etl_job(spark, sf001, folder=scratch)
    assert_same_rows(out.collect(), borrower_plans.engineer_features(spark, sf001).collect())
    audit = stages.read_table(spark, f"{scratch}/load_audit").first()
    assert audit.total_rows == out.count()
    assert stages.read_table(spark, f"{scratch}/default_rate_by_utilization").count() >= 3


def test_etl_job_refuses_repeated_keys_and_writes_nothing(spark, sf001, scratch):
    data = f"{scratch}/data"
    train = spark.read.parquet(f"{sf001}/borrower_train.parquet")
    train.unionByName(train.limit(1)).write.parquet(f"{data}/borrower_train.parquet")
    spark.read.parquet(f"{sf001}/borrower_test.parquet").write.parquet(f"{data}/borrower_test.parquet")
    with pytest.raises(jobs.KeyViolationError):
        jobs.etl_job(spark, data, folder=f"{scratch}/out")
    assert stages.latest_version(spark, f"{scratch}/out/borrowers") is None


def test_clean_stage_is_reused_until_refresh(spark, sf001, sf0001, scratch):
    first = jobs.materialize_clean_stage(spark, sf001, folder=scratch).count()
    # different inputs, same stage folder: the stored stage comes back unchanged
    assert jobs.materialize_clean_stage(spark, sf0001, folder=scratch).count() == first
    refreshed = jobs.materialize_clean_stage(spark, sf0001, refresh=True, folder=scratch).count()
    assert refreshed == spark.read.parquet(f"{sf0001}/borrower_train.parquet").count() + \
        spark.read.parquet(f"{sf0001}/borrower_test.parquet").count()


def _lines(spark, path):
    return spark.read.text(path).coalesce(1).toPandas()["value"].tolist()


def test_export_job_writes_ordered_csv_files(spark, sf001, scratch):
    names = {"delinquency_by_tier_utilization", "collections_funnel", "survival_by_tier"}
    counts = {r.output_name: r.row_count for r in jobs.export_job(spark, sf001, folder=scratch).collect()}
    assert set(counts) == names
    assert {f for f in os.listdir(scratch) if not f.startswith(".")} == {f"{n}.csv" for n in names}
    header, *rows = _lines(spark, f"{scratch}/survival_by_tier.csv")
    assert header == "risk_tier,time_months,survival_probability,duration_source"
    expected = scoring.survival_by_tier(spark, sf001).collect()
    assert [r.split(",")[:2] for r in rows] == [[r.risk_tier, str(r.time_months)] for r in expected]
    assert {r.split(",")[3] for r in rows} == {"constructed_deterministic_not_observed"}
    assert counts["survival_by_tier"] == len(expected)


def test_dashboard_from_stored_scores_neither_fits_nor_scores(spark, sf001, scratch, monkeypatch):
    stored = scoring.tiered(spark, sf001)
    stages.write_table(stored, f"{scratch}/trained/scored_borrowers", partition_by=("source_flag",))
    monkeypatch.setattr(jobs, "training_job", None)
    first, again = (jobs.export_stored_scores_job(spark, sf001, f"{scratch}/out", f"{scratch}/trained").collect() for _ in range(2))
    assert first == again == jobs.export_dashboard_tables(spark, sf001, f"{scratch}/scorecard").collect()
    assert sum(r["count"] for r in first if r.stage == "flagged") == stored.where("risk_tier IS NOT NULL").count()


def test_a_new_run_replaces_the_files_and_a_stopped_one_does_not(spark, scratch):
    def files():
        return {f: open(f"{scratch}/out/{f}").read() for f in os.listdir(f"{scratch}/out") if not f.startswith(".")}

    for n in (2, 3):
        stages.replace_csv_files({name: spark.range(n).coalesce(1) for name in "ab"}, f"{scratch}/out")
        assert files() == {f"{name}.csv": "id\n" + "".join(f"{i}\n" for i in range(n)) for name in "ab"}
    before = files()
    with pytest.raises(Exception, match="made to fail"):
        stages.replace_csv_files({"a": spark.range(9).coalesce(1), "b": spark.range(1).select(F.raise_error(F.lit("made to fail")))}, f"{scratch}/out")
    assert files() == before


def _write(path, *lines):
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_each_delivered_file_is_read_by_its_own_header(spark, scratch):
    os.mkdir(f"{scratch}/in")
    _write(f"{scratch}/in/a.csv", ",age,DebtRatio", "1,30,0.5", "2,,NA")
    _write(f"{scratch}/in/b.csv", "DebtRatio,Unnamed: 0,age", "0.25,3,40")
    rows = {r.id: (r.age, r.debt_ratio) for r in read_raw_csv(spark, f"{scratch}/in").collect()}
    assert rows == {1: (30, 0.5), 2: (None, None), 3: (40, 0.25)}


@pytest.mark.parametrize("record", ["4,30", "4,30,0.5,7"])
def test_records_of_another_length_fail_the_job(spark, scratch, record):
    _write(f"{scratch}/x.csv", ",age,DebtRatio", "1,30,0.5", record)
    with pytest.raises(Exception, match="(?i)malformed"):
        read_raw_csv(spark, f"{scratch}/x.csv").select("id").collect()


def test_repeated_keys_in_delivered_files_leave_nothing_behind(spark, scratch):
    _write(f"{scratch}/x.csv", ",SeriousDlqin2yrs,age", "1,0,30", "1,0,31")
    with pytest.raises(jobs.KeyViolationError):
        jobs.etl_csv_job(spark, f"{scratch}/x.csv", f"{scratch}/x.csv", f"{scratch}/etl")
    assert not os.path.exists(f"{scratch}/etl")


def test_delivered_csv_to_dashboard_files(spark, scratch):
    # two small extracts made up for this test
    head = (",SeriousDlqin2yrs,RevolvingUtilizationOfUnsecuredLines,age,NumberOfTime30-59DaysPastDueNotWorse,DebtRatio,MonthlyIncome,"
            "NumberOfOpenCreditLinesAndLoans,NumberOfTimes90DaysLate,NumberRealEstateLoansOrLines,NumberOfTime60-89DaysPastDueNotWorse,"
            "NumberOfDependents")
    for name, label in (("labeled", lambda i: i % 5 == 0), ("unlabeled", lambda i: None)):
        rows = [f"{i},{'NA' if label(i) is None else int(label(i))},{i % 10 / 10},{30 + i}.0,{i % 4},0.{i % 9},{3000 + i},5,0,1,0,"
                for i in range(1, 41)]
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write("\n".join([head, *rows]) + "\n")
    people = jobs.etl_csv_job(spark, f"{scratch}/labeled.csv", f"{scratch}/unlabeled.csv", f"{scratch}/etl")
    assert people.count() == 80
    scored = tiers.assign_risk_tiers(tiers.score_with_scorecard(people))
    written = jobs.write_dashboard(spark, scored, economics.Policy(), f"{scratch}/dashboard").collect()
    assert sum(r["count"] for r in written if r.stage == "flagged") == 80
    assert sum(r["count"] for r in written if r.output_name == "delinquency_by_tier_utilization") == 40


def test_no_python_udf_and_pushed_filters_in_core_plans(spark, sf001):
    plan = scoring.tiered(spark, sf001).where(F.col("source_flag") == "train")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    report = borrower_plans.default_rate_by_utilization(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in report


def test_a_failed_write_leaves_the_previous_version_current(spark, scratch):
    table = f"{scratch}/t"
    first = stages.write_table(spark.range(3), table)

    def broken(path):
        spark.range(5).write.parquet(path)
        raise RuntimeError("stopped after writing data, before commit")

    with pytest.raises(RuntimeError):
        stages.write_version(spark, table, broken)
    assert stages.latest_version(spark, table) == first
    assert stages.read_table(spark, table).count() == 3
