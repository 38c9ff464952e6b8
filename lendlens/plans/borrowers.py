"""Borrower-table queries: loading, cleaning, features and default-rate reports.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over the
extracts ``borrower_train`` and ``borrower_test`` found in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, features, profiling, reports
from .tables import borrowers, cleaning_model, raw_population


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both extracts read with the declared schema, NaN as NULL, stacked and tagged."""
    return raw_population(spark, data_dir)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that would break the (source_flag, id) primary key."""
    return reports.key_violations(raw_population(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, labeled, unlabeled and NULL-label row counts."""
    return reports.load_audit(raw_population(spark, data_dir))


def impute_invalid_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero ages replaced by the median of the valid ages over both extracts."""
    return cleaning.impute_invalid_age(raw_population(spark, data_dir), model=cleaning_model(spark, data_dir))


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing income filled with its age band's median (bands of the repaired age), else the global median."""
    return cleaning.impute_group_median(raw_population(spark, data_dir), model=cleaning_model(spark, data_dir))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing dependents filled with the most frequent value; the smallest wins a tie."""
    return cleaning.impute_mode(raw_population(spark, data_dir), model=cleaning_model(spark, data_dir))


def cap_at_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debt ratio and utilization capped at their own 99th percentile, upper side only."""
    return cleaning.cap_at_quantile(raw_population(spark, data_dir), model=cleaning_model(spark, data_dir))


def replace_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-count codes 96 and 98 replaced by each column's median of real values, rows flagged."""
    return cleaning.replace_sentinels(raw_population(spark, data_dir), model=cleaning_model(spark, data_dir))


def clean_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaning rule, in order, over both sources; every row kept."""
    return cleaning_model(spark, data_dir).transform(raw_population(spark, data_dir))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17-column borrowers table."""
    return borrowers(spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaning rule: rows changed, the statistic used, and maxima before and after capping."""
    return cleaning.cleaning_audit(raw_population(spark, data_dir), model=cleaning_model(spark, data_dir))


def missingness_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing income, dependents and payment-to-income counts before and after cleaning."""
    return profiling.missingness_before_after(raw_population(spark, data_dir), borrowers(spark, data_dir))


def default_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled borrowers, defaults and the default rate in percent."""
    return reports.default_rate_overall(borrowers(spark, data_dir))


def default_rate_by_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per utilization band, in business order."""
    return reports.default_rate_by_utilization(borrowers(spark, data_dir))


def default_rate_by_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per prior-delinquency bucket 0, 1-2, 3-5, 6+."""
    return reports.default_rate_by_delinquency(borrowers(spark, data_dir))


def default_rate_by_age_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per age decade of the cleaned age."""
    return reports.default_rate_by_age_decade(borrowers(spark, data_dir))


def avg_pti_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean payment-to-income ratio per default status."""
    return reports.avg_pti_by_status(borrowers(spark, data_dir))


def median_pti_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median payment-to-income ratio per default status."""
    return reports.median_pti_by_status(borrowers(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each label value among labeled borrowers."""
    return reports.class_balance(borrowers(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: payment-to-income and delinquency-count summary statistics."""
    return profiling.feature_summary(borrowers(spark, data_dir))


def delinquency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: counts of the ten smallest delinquency-count values."""
    return profiling.delinquency_distribution(borrowers(spark, data_dir))


def bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: count and percent per utilization band, empty bands included."""
    return profiling.bucket_distribution(borrowers(spark, data_dir))


def utilization_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utilization band by default status counts with row percentages."""
    return profiling.utilization_crosstab(borrowers(spark, data_dir))


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each clipped delinquency count within each default class."""
    return profiling.class_histogram(borrowers(spark, data_dir))


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of the clipped payment-to-income ratio per class on a 200-point grid."""
    return profiling.class_density(borrowers(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of twelve columns among labeled rows, NULLs dropped per pair."""
    return profiling.correlation_matrix(features.labeled(borrowers(spark, data_dir)))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of eleven columns with the default label, strongest first."""
    return profiling.target_correlation(features.labeled(borrowers(spark, data_dir)))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of every numeric borrowers column."""
    return profiling.describe_columns(borrowers(spark, data_dir))


def clip_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot-ready labeled rows: clipped ratio and delinquency count, class names."""
    return features.clip_and_label(borrowers(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen model features and the label for labeled borrowers."""
    return features.feature_matrix(borrowers(spark, data_dir))


def run_sql(spark: SparkSession, data_dir: str, statement: str | None = None) -> DataFrame:
    """Run an analyst's SQL over the borrowers table registered as view ``borrowers``.

    Without a statement, runs the overall default-rate question.
    """
    borrowers(spark, data_dir).createOrReplaceTempView("borrowers")
    sql = statement or ("SELECT count(*) AS borrower_count, sum(serious_dlq_2yrs) AS defaults, "
                        "round(100.0 * sum(serious_dlq_2yrs) / count(*), 2) AS default_rate_pct "
                        "FROM borrowers WHERE source_flag = 'train'")
    return spark.sql(sql)



def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature's distribution in the unlabeled extract is from the labeled one."""
    return profiling.extract_drift(borrowers(spark, data_dir))
