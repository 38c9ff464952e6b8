"""Structured Streaming jobs over arriving extracts and the repayment feed.

Every job keeps its checkpoint and output in a workspace below the shared
folder (``spark.checkpoint.dir``), keyed by its input paths, so a restarted
job resumes from its committed offsets: rows are neither skipped nor
repeated.  Sinks are the exactly-once Parquet file sink (appends) or
versioned whole-result tables written from ``foreachBatch`` (complete
aggregates), where each micro-batch id writes its own version and a
replayed batch simply writes the same rows again.

``run_until_caught_up`` drives a query with an ``availableNow`` trigger,
which processes everything present at start and stops; scheduled every few
minutes, or with a processing-time trigger instead, the same code serves a
continuously arriving feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.bands import business_order, utilization_band
from ..functions.numeric import rate_pct
from ..operators.cleaning import CleaningModel, fit_cleaning
from ..operators.features import engineer_features
from ..operators.servicing import normalize_status, utc_date
from ..operators.tiers import TierCutoffs, fit_tier_cutoffs, score_with_scorecard, tier_expr
from ..schemas import (EXTRACT_SCHEMA, LABELED, REPAYMENT_COLUMNS, REPAYMENTS_SCHEMA, UNLABELED,
                       UTILIZATION_BANDS)
from ..session import workspace
from ..sources import stages
from ..sources.extracts import conform_extract, read_combined

PAID_STATUSES = ("paid", "partial")
FILES_PER_BATCH = 1000  # a backlog is worked off, and committed, in batches of this many files


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, however long its backlog; surface its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _extract_stream(spark: SparkSession, path: str, source_flag: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    reader = spark.readStream.schema(EXTRACT_SCHEMA)
    reader = reader.option("maxFilesPerTrigger", max_files)
    return conform_extract(reader.parquet(path)).withColumn("source_flag", F.lit(source_flag))


def _versioned_sink(table: str):
    """foreachBatch writer: each micro-batch writes the whole result as a new version."""
    def write(batch: DataFrame, batch_id: int) -> None:
        stages.write_table(batch, f"{table}/batch-{batch_id:012d}")
    return write


def _latest_batch_table(spark: SparkSession, table: str) -> DataFrame | None:
    if not stages.path_exists(spark, table):
        return None
    fs, p = stages._fs(spark, table)
    batches = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("batch-"))
    for name in reversed(batches):
        df = stages.read_table(spark, f"{table}/{name}")
        if df is not None:
            return df
    return None


# -- frozen batch statistics -------------------------------------------------

def frozen_scoring_model(spark: SparkSession, labeled_path: str, unlabeled_path: str,
                         folder: str) -> tuple[CleaningModel, TierCutoffs]:
    """Cleaning statistics and tier cut points, computed once in batch and stored as tables."""
    stats_table, cuts_table = f"{folder}/cleaning_statistics", f"{folder}/tier_cutoffs"
    stored_stats = stages.read_table(spark, stats_table)
    stored_cuts = stages.read_table(spark, cuts_table)
    if stored_stats is not None and stored_cuts is not None:
        return CleaningModel.from_frame(stored_stats), TierCutoffs.from_frame(stored_cuts)
    raw = read_combined(spark, labeled_path, unlabeled_path)
    model = fit_cleaning(raw)
    cutoffs = fit_tier_cutoffs(score_with_scorecard(engineer_features(model.transform(raw))))
    stages.write_table(model.to_frame(spark).coalesce(1), stats_table)
    stages.write_table(cutoffs.to_frame(spark).coalesce(1), cuts_table)
    return model, cutoffs


def borrower_scoring_stream(spark: SparkSession, labeled_path: str, unlabeled_path: str,
                            stream_path: str | None = None, folder: str | None = None,
                            max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Score unlabeled extract rows as they arrive with frozen batch statistics.

    ``labeled_path`` and ``unlabeled_path`` are the batch extracts the
    statistics are frozen from; ``stream_path`` (a folder or glob, default
    the unlabeled extract's folder) is where unlabeled rows arrive.
    Returns the scored table accumulated so far: one row per arrived row
    with its score and tier.
    """
    stream_path = stream_path or unlabeled_path
    folder = folder or workspace(spark, "borrower-scoring-stream", labeled_path, unlabeled_path, stream_path)
    model, cutoffs = frozen_scoring_model(spark, labeled_path, unlabeled_path, folder)
    rows = _extract_stream(spark, stream_path, UNLABELED, max_files_per_trigger)
    scored = score_with_scorecard(engineer_features(model.transform(rows)))
    out = scored.select("source_flag", "id", "default_proba", tier_expr("default_proba", cutoffs).alias("risk_tier"))
    sink = f"{folder}/scored"
    query = (out.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", f"{folder}/checkpoint").outputMode("append")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.schema(out.schema).parquet(sink)


def frozen_utilization_cap(spark: SparkSession, labeled_path: str, unlabeled_path: str, folder: str) -> float | None:
    stats_table = f"{folder}/cleaning_statistics"
    stored = stages.read_table(spark, stats_table)
    if stored is not None:
        return CleaningModel.from_frame(stored).values["revolving_utilization_cap"]
    model = fit_cleaning(read_combined(spark, labeled_path, unlabeled_path))
    stages.write_table(model.to_frame(spark).coalesce(1), stats_table)
    return model.values["revolving_utilization_cap"]


def labeled_rate_stream(spark: SparkSession, labeled_path: str, unlabeled_path: str,
                        stream_path: str | None = None, folder: str | None = None,
                        max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Running default rate per utilization band over arriving labeled rows.

    Rows arrive under ``stream_path`` (a folder or glob, default the
    labeled extract's folder).  The band uses utilization capped at a cap
    frozen in batch over both extracts; counts and
    defaults per band are streaming state, checkpointed, so a restart never
    counts a row twice.
    """
    stream_path = stream_path or labeled_path
    folder = folder or workspace(spark, "labeled-rate-stream", labeled_path, unlabeled_path, stream_path)
    cap = frozen_utilization_cap(spark, labeled_path, unlabeled_path, folder)
    rows = _extract_stream(spark, stream_path, LABELED, max_files_per_trigger)
    util = F.col("revolving_utilization")
    capped = F.when(util > F.lit(cap), F.lit(cap)).otherwise(util) if cap is not None else util
    counts = (rows.withColumn("revolving_utilization_bucket", utilization_band(capped))
              .groupBy("revolving_utilization_bucket")
              .agg(F.count(F.lit(1)).alias("borrower_count"), F.sum("serious_dlq_2yrs").alias("defaults")))
    table = f"{folder}/band_counts"
    query = (counts.writeStream.outputMode("complete").foreachBatch(_versioned_sink(table))
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    run_until_caught_up(query)
    latest = _latest_batch_table(spark, table)
    if latest is None:
        latest = spark.createDataFrame([], "revolving_utilization_bucket string, borrower_count long, defaults long")
    return (latest.select("revolving_utilization_bucket", F.col("borrower_count").cast("long"),
                          rate_pct(F.col("defaults"), F.col("borrower_count")).alias("default_rate_pct"))
            .orderBy(business_order(F.col("revolving_utilization_bucket"), UTILIZATION_BANDS),
                     "revolving_utilization_bucket"))


def _repayment_stream(spark: SparkSession, path: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    reader = spark.readStream.schema(REPAYMENTS_SCHEMA)
    reader = reader.option("maxFilesPerTrigger", max_files)
    events = reader.parquet(path).dropDuplicates(["event_id"])
    return events.withColumn("status", normalize_status(F.col("status"))).select(*REPAYMENT_COLUMNS)


def repayment_ingest_stream(spark: SparkSession, repayments_path: str, folder: str | None = None,
                            max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Append distinct, status-normalised events to an events table.

    Deduplication state holds every event id seen, so a redelivered copy is
    dropped however late it arrives; for large feeds run it with the
    RocksDB state store provider.
    """
    folder = folder or workspace(spark, "repayment-ingest-stream", repayments_path)
    events = _repayment_stream(spark, repayments_path, max_files_per_trigger)
    sink = f"{folder}/events"
    query = (events.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", f"{folder}/checkpoint").outputMode("append")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.schema(REPAYMENTS_SCHEMA).parquet(sink).select(*REPAYMENT_COLUMNS)


def payments_received_daily_stream(spark: SparkSession, repayments_path: str, folder: str | None = None,
                                   max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Daily received-money totals (UTC date of arrival) over distinct events.

    Late arrivals update their day: the per-day totals are streaming state
    and the complete result is rewritten each micro-batch.
    """
    folder = folder or workspace(spark, "payments-received-daily-stream", repayments_path)
    events = _repayment_stream(spark, repayments_path, max_files_per_trigger)
    paid = F.when(F.col("status").isin(*PAID_STATUSES), F.col("amount_paid"))
    daily = events.groupBy(utc_date(F.col("received_at")).alias("receipt_date")).agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum(paid), F.lit(0.0)).alias("paid_amount"))
    table = f"{folder}/daily"
    query = (daily.writeStream.outputMode("complete").foreachBatch(_versioned_sink(table))
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    run_until_caught_up(query)
    latest = _latest_batch_table(spark, table)
    if latest is None:
        latest = spark.createDataFrame([], "receipt_date date, events long, paid_amount double")
    return latest.select("receipt_date", F.col("events").cast("long"), "paid_amount").orderBy("receipt_date")


def outreach_trigger_stream(spark: SparkSession, repayments_path: str, targets: Callable[[], DataFrame],
                            folder: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """One trigger per borrower at the first missed installment that the feed reports.

    ``targets`` gives the loans to watch (``loan_id``, ``source_flag``,
    ``borrower_id``, ``risk_tier``); it is asked once and its rows are kept for
    later runs.  The earliest event of each borrower is streaming state, so an
    earlier event that arrives late replaces the trigger, a copy changes
    nothing, and neither do the order of arrival or the size of batches.
    """
    folder = folder or workspace(spark, "outreach-trigger-stream", repayments_path)
    watched = stages.materialize_once(spark, f"{folder}/watched_loans", targets)
    reader = spark.readStream.schema(REPAYMENTS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    missed = reader.parquet(repayments_path).where(normalize_status(F.col("status")) == "missed")
    first = F.min(F.struct(F.col("received_at").alias("triggered_at"), "event_id", "loan_id")).alias("first")
    triggers = missed.select("event_id", "loan_id", "received_at").join(watched, "loan_id").groupBy(
        "source_flag", "borrower_id", "risk_tier").agg(first)
    out = triggers.select("source_flag", "borrower_id", "risk_tier", "first.loan_id", "first.event_id", "first.triggered_at")
    table = f"{folder}/triggers"
    query = (out.writeStream.outputMode("complete").foreachBatch(_versioned_sink(table))
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    run_until_caught_up(query)
    latest = _latest_batch_table(spark, table)
    return spark.createDataFrame([], out.schema) if latest is None else latest.select(*out.columns)
