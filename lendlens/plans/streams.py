"""Streaming queries over a data folder: each runs its stream until caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..streaming import jobs
from . import scoring
from .tables import loans, table_path


def arriving(data_dir: str, name: str) -> str:
    """Glob of the files of one table: the delivered file and any later ``<name>*.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def borrower_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabeled borrowers scored and tiered as their extract files arrive."""
    return jobs.borrower_scoring_stream(spark, table_path(data_dir, "borrower_train"),
                                        table_path(data_dir, "borrower_test"),
                                        stream_path=arriving(data_dir, "borrower_test"))


def labeled_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running default rate per utilization band over arriving labeled borrowers."""
    return jobs.labeled_rate_stream(spark, table_path(data_dir, "borrower_train"),
                                    table_path(data_dir, "borrower_test"),
                                    stream_path=arriving(data_dir, "borrower_train"))


def repayment_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repayment feed appended to an events table without redelivered copies."""
    return jobs.repayment_ingest_stream(spark, arriving(data_dir, "repayments"))


def payments_received_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily received-money totals of the repayment feed, late arrivals included."""
    return jobs.payments_received_daily_stream(spark, arriving(data_dir, "repayments"))


def outreach_trigger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first missed installment of each High or Medium risk borrower, to reach out before arrears grow."""
    def targets() -> DataFrame:
        people = scoring.assign_risk_tiers(spark, data_dir).where(F.col("risk_tier").isin("High", "Medium")).select(
            "source_flag", F.col("id").alias("borrower_id"), "risk_tier")
        return loans(spark, data_dir).select("loan_id", "source_flag", "borrower_id").join(people, ["source_flag", "borrower_id"])

    return jobs.outreach_trigger_stream(spark, arriving(data_dir, "repayments"), targets)
