"""Streams end equal to their batch queries, across restarts and late files."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from lendlens.plans import borrowers as borrower_plans
from lendlens.plans import scoring, servicing, streams
from lendlens.plans.tables import table_path
from lendlens.schemas import REPAYMENTS_SCHEMA
from lendlens.streaming import jobs


def _split_into_files(spark, source: str, folder: str, parts: int, order_col: str) -> list[str]:
    """Write the rows of ``source`` as ``parts`` files, one per slice of ``order_col``."""
    df = spark.read.parquet(source).withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i}"
        df.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_scoring_stream_restart_neither_skips_nor_repeats(spark, sf001, scratch):
    parts = _split_into_files(spark, table_path(sf001, "borrower_test"), f"{scratch}/parts", 3, "id")
    incoming = f"{scratch}/incoming"
    state = f"{scratch}/state"
    # first run sees two files, then a third arrives
    for p in parts[:2]:
        spark.read.parquet(p).write.parquet(f"{incoming}/{p.rsplit('/', 1)[1]}")
    first = jobs.borrower_scoring_stream(spark, table_path(sf001, "borrower_train"),
                                         table_path(sf001, "borrower_test"), stream_path=f"{incoming}/*",
                                         folder=state, max_files_per_trigger=1).count()
    spark.read.parquet(parts[2]).write.parquet(f"{incoming}/part-3")
    out = jobs.borrower_scoring_stream(spark, table_path(sf001, "borrower_train"),
                                       table_path(sf001, "borrower_test"), stream_path=f"{incoming}/*",
                                       folder=state, max_files_per_trigger=1)
    expected = scoring.assign_risk_tiers(spark, sf001).where(F.col("source_flag") == "test")
    assert 0 < first < out.count()
    assert_same_rows(out.collect(), expected.collect())


def test_labeled_rate_stream_counts_each_row_once(spark, sf001, scratch):
    parts = _split_into_files(spark, table_path(sf001, "borrower_train"), f"{scratch}/parts", 4, "id")
    incoming = f"{scratch}/incoming"
    for p in parts[:3]:
        spark.read.parquet(p).write.parquet(f"{incoming}/{p.rsplit('/', 1)[1]}")
    args = (spark, table_path(sf001, "borrower_train"), table_path(sf001, "borrower_test"))
    jobs.labeled_rate_stream(*args, stream_path=f"{incoming}/*", folder=f"{scratch}/state",
                             max_files_per_trigger=2).collect()
    spark.read.parquet(parts[3]).write.parquet(f"{incoming}/part-4")
    out = jobs.labeled_rate_stream(*args, stream_path=f"{incoming}/*", folder=f"{scratch}/state")
    assert_same_rows(out.collect(), borrower_plans.default_rate_by_utilization(spark, sf001).collect())


def test_repayment_streams_drop_late_copies(spark, sf001, scratch):
    parts = _split_into_files(spark, table_path(sf001, "repayments"), f"{scratch}/parts", 3, "received_at")
    incoming = f"{scratch}/incoming"
    for p in parts:
        spark.read.parquet(p).write.parquet(f"{incoming}/{p.rsplit('/', 1)[1]}")
    # a redelivered batch: the first file's rows arrive again, last
    spark.read.parquet(parts[0]).write.parquet(f"{incoming}/redelivered")
    events = jobs.repayment_ingest_stream(spark, f"{incoming}/*", folder=f"{scratch}/ingest",
                                          max_files_per_trigger=1)
    distinct = spark.read.parquet(table_path(sf001, "repayments")).select("event_id").distinct().count()
    assert events.count() == distinct == events.select("event_id").distinct().count()
    daily = jobs.payments_received_daily_stream(spark, f"{incoming}/*", folder=f"{scratch}/daily",
                                                max_files_per_trigger=1)
    assert daily.agg(F.sum("events")).first()[0] == distinct
    quarantined = servicing.repayment_validation(spark, sf001)
    assert quarantined.count() == quarantined.join(events, "event_id", "left_semi").count() > 0


def test_earlier_missed_installment_that_arrives_late_replaces_the_trigger(spark, scratch):
    def deliver(name, *events):
        rows = [(e, loan, 1, None, None, None, 1.0, None, status, "app", at, None) for e, loan, status, at in events]
        spark.createDataFrame([r[:10] + (None, None) for r in rows], REPAYMENTS_SCHEMA).drop("received_at").join(
            spark.createDataFrame([(r[0], r[10]) for r in rows], "event_id long, at string"), "event_id").withColumn(
            "received_at", F.col("at").cast("timestamp")).select(REPAYMENTS_SCHEMA.names).coalesce(1).write.parquet(f"{scratch}/feed/{name}")

    def run(state="state", files=1000):
        found = jobs.outreach_trigger_stream(spark, f"{scratch}/feed/*", lambda: watched, f"{scratch}/{state}", files)
        return {(r.source_flag, r.borrower_id): (r.risk_tier, r.loan_id, r.event_id, r.triggered_at.day) for r in found.collect()}

    watched = spark.createDataFrame([(1, "train", 7, "High"), (2, "train", 7, "High"), (3, "test", 7, "Medium")],
                                    "loan_id long, source_flag string, borrower_id long, risk_tier string")
    deliver("a", (10, 1, " Missed", "2026-01-05"), (11, 3, "paid", "2026-01-01"), (12, 99, "missed", "2026-01-01"))
    assert run() == {("train", 7): ("High", 1, 10, 5)}
    deliver("b", (10, 1, " Missed", "2026-01-05"), (14, 2, "missed", "2026-01-02"), (13, 2, "MISSED", "2026-01-02"))
    deliver("c", (15, 3, "missed", "2026-01-09"), (16, 1, "paid", "2026-01-09"), (17, 1, None, "2026-01-01"))
    assert run() == run() == run("afresh", files=1) == {("train", 7): ("High", 2, 13, 2), ("test", 7): ("Medium", 3, 15, 9)}


def test_triggers_equal_the_batch_result(spark, sf001):
    found = streams.outreach_trigger_stream(spark, sf001).collect()
    con = duck(sf001)
    con.register("tiers", scoring.assign_risk_tiers(spark, sf001).toPandas())
    expected = con.execute("""
        SELECT DISTINCT ON (l.source_flag, l.borrower_id) l.source_flag, l.borrower_id, t.risk_tier, l.loan_id, r.event_id, r.received_at
        FROM repayments r JOIN loans l USING (loan_id) JOIN tiers t ON t.source_flag = l.source_flag AND t.id = l.borrower_id
        WHERE lower(trim(r.status)) = 'missed' AND t.risk_tier IN ('High', 'Medium')
        ORDER BY l.source_flag, l.borrower_id, r.received_at, r.event_id""").fetchall()
    assert len(found) > 50
    assert_same_rows([tuple(r)[:5] for r in found], [r[:5] for r in expected])
