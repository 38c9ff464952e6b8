"""Loan-book queries: how loans roll, default by vintage and recover."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import book, economics, servicing
from ..session import workspace
from ..sources import stages
from .scoring import tiered
from .servicing import state
from .tables import loans, scenarios

FIRST_MONTH = datetime(2024, 1, 1)


def loan_roll_rates(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Monthly moves between delinquency states; the state of every loan at every month end is stored."""
    table = f"{folder or workspace(spark, 'loan-states', data_dir)}/loan_states"
    ends = book.month_ends(FIRST_MONTH, servicing.SERVICING_CUTOFF)
    path = stages.write_table(book.loan_states(state(spark, data_dir), loans(spark, data_dir), ends), table)
    return book.roll_rates(spark.read.parquet(path))


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative defaulted share of principal per origination month and plan length."""
    durations = servicing.default_durations(state(spark, data_dir), loans(spark, data_dir))
    return book.vintage_curves(loans(spark, data_dir), durations)


def observed_recovery_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed recovery of late installments per tier beside the base policy's assumed success rate."""
    policy = economics.policy_from_scenarios(scenarios(spark, data_dir))
    return book.recovery_by_tier(state(spark, data_dir), loans(spark, data_dir), tiered(spark, data_dir), policy.success_rate)


def loss_provision_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Expected loss of the open book over the next year per plan length and delinquency state; each loan's is stored."""
    folder = folder or workspace(spark, "loss-provision", data_dir)
    end = servicing.SERVICING_CUTOFF
    start = end.replace(year=end.year - 1)
    current, book_of_loans = state(spark, data_dir), loans(spark, data_dir)
    states = book.loan_states(current, book_of_loans, book.month_ends(start, end))
    rows = spark.read.parquet(stages.write_table(book.open_loans(states, current, book_of_loans, start, end), f"{folder}/book"))
    policy = economics.policy_from_scenarios(scenarios(spark, data_dir))
    open_ = spark.read.parquet(stages.write_table(book.provisions(rows, policy.loss_given_default), f"{folder}/provisions"))
    return open_.groupBy("n_installments", "state").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("balance").alias("balance"), F.max("observed_loans").alias("observed_loans"),
        F.max("default_rate").alias("default_rate"), F.sum("provision").alias("provision")).orderBy("n_installments", "state")
