"""Servicing queries over the repayment feed and the loan book.

Reports recompute installment state from the whole feed.
``installment_state_upsert`` keeps a stored state table current and gives the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import servicing, survival, tiers
from ..operators.tiers import tier_order
from .scoring import scorecard_cutoffs, tiered
from ..session import workspace
from ..sources import stages
from .tables import loans, repayments

OBSERVED_SOURCE = "observed_repayments"
OBSERVED_HORIZON_MONTHS = 30


def state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current installment state from all valid events; taking the latest event makes redelivered copies harmless."""
    events = servicing.normalized_events(repayments(spark, data_dir))
    return servicing.installment_state(servicing.valid_events(events, loans(spark, data_dir)))


def repayment_validation(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Distinct events failing a check, written to a quarantine table with their reasons."""
    ev = servicing.distinct_events(repayments(spark, data_dir))
    failures = servicing.validation_failures(ev, loans(spark, data_dir))
    table = f"{folder or workspace(spark, 'repayment-quarantine', data_dir)}/quarantine"
    quarantined = ev.join(failures, "event_id").select("event_id", "reason", *[c for c in ev.columns
                                                                              if c != "event_id"])
    path = stages.write_table(quarantined, table)
    return spark.read.parquet(path).select("event_id", "reason")


def installment_state_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the feed's valid events into the stored installment state table.

    The current committed state (if any) and the events are reduced to the
    latest event per installment, and the result is committed as the new
    state version: an older event never overwrites a newer one, and merging
    the same events again leaves the state unchanged.
    """
    table = f"{folder or workspace(spark, 'installment-state', data_dir)}/state"
    ev = servicing.normalized_events(repayments(spark, data_dir))
    current = stages.read_table(spark, table)
    merged = servicing.merge_installment_state(current, servicing.valid_events(ev, loans(spark, data_dir)))
    path = stages.write_table(merged, table)
    return spark.read.parquet(path).select(*servicing.STATE_COLUMNS)


def installment_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the feed into the stored history of every installment's states, from which any past date can be read."""
    table = f"{folder or workspace(spark, 'installment-history', data_dir)}/history"
    events = servicing.valid_events(servicing.normalized_events(repayments(spark, data_dir)), loans(spark, data_dir))
    merged = servicing.merge_installment_history(stages.read_table(spark, table), events)
    return spark.read.parquet(stages.write_table(merged, table))


def survival_tier_test(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Log-rank test between risk tiers; each tier's survival is stored with its standard error."""
    durations = servicing.default_durations(state(spark, data_dir), loans(spark, data_dir))
    folder = folder or workspace(spark, "survival-test", data_dir)
    counts = spark.read.parquet(stages.write_table(servicing.durations_by_tier(durations, tiered(spark, data_dir)).groupBy(
        "risk_tier", "duration_months").agg(F.sum("loans").alias("loans"), F.sum(F.col("loans") * F.col("event")).alias("defaults")), f"{folder}/counts"))
    stages.write_table(survival.survival_with_errors(counts).coalesce(1), f"{folder}/survival")
    return survival.log_rank(counts)


def delinquency_counts_from_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: 30-59, 60-89 and 90+ days-late installments over two years."""
    return servicing.delinquency_counts(state(spark, data_dir), loans(spark, data_dir))


def observed_default_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan: months to the first 90-days-late default, or to the cut-off."""
    return servicing.default_durations(state(spark, data_dir), loans(spark, data_dir)).drop("merchant_id")


def merchant_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed 90-days-late default rate of loans per merchant."""
    return servicing.merchant_delinquency(servicing.default_durations(state(spark, data_dir),
                                                                      loans(spark, data_dir)))


def survival_observed_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier of loans per borrower tier on observed months to default."""
    durations = servicing.default_durations(state(spark, data_dir), loans(spark, data_dir))
    counts = servicing.durations_by_tier(durations, tiered(spark, data_dir))
    km = survival.kaplan_meier(counts, ["risk_tier"], OBSERVED_HORIZON_MONTHS, weight_col="loans")
    return km.withColumn("duration_source", F.lit(OBSERVED_SOURCE)).orderBy(tier_order(), "time_months")


def collections_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers with unpaid past-due installments, riskiest tier and largest arrears first."""
    return servicing.collections_queue(state(spark, data_dir), loans(spark, data_dir),
                                       tiered(spark, data_dir))


def survival_observed_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier of all loans on observed months to first 90-days-late default."""
    durations = servicing.default_durations(state(spark, data_dir), loans(spark, data_dir))
    counts = durations.groupBy("duration_months", "event").agg(F.count(F.lit(1)).alias("loans"))
    return survival.kaplan_meier(counts, [], OBSERVED_HORIZON_MONTHS, weight_col="loans").orderBy("time_months")


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How recounting delinquencies from repayment history moves borrowers between tiers."""
    counts = servicing.delinquency_counts(state(spark, data_dir), loans(spark, data_dir))
    return tiers.tier_migration(tiered(spark, data_dir), counts, scorecard_cutoffs(spark, data_dir))
