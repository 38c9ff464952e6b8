"""Default-rate reports over the labeled borrowers.

Every report is one partial-and-final aggregation; sort keys follow the
business order of the grouping label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import business_order, delinquency_bucket
from ..functions.numeric import rate_pct
from ..schemas import DELINQUENCY_BUCKETS, LABELED, UTILIZATION_BANDS
from .features import labeled
from .ranking import join_on_keys, quantiles


def _rate_aggs() -> list[Column]:
    label = F.col("serious_dlq_2yrs")
    return [F.count(F.lit(1)).alias("borrower_count"),
            rate_pct(F.sum(label), F.count(F.lit(1))).alias("default_rate_pct")]


def default_rate_by(borrowers: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Count and rate in percent (2 places, half away from zero) per key value."""
    return labeled(borrowers).groupBy(key.alias(key_name)).agg(*_rate_aggs())


def default_rate_overall(borrowers: DataFrame) -> DataFrame:
    label = F.col("serious_dlq_2yrs")
    n = F.count(F.lit(1))
    return labeled(borrowers).agg(n.alias("borrower_count"), F.sum(label).cast("long").alias("defaults"),
                                  rate_pct(F.sum(label), n).alias("default_rate_pct"))


def default_rate_by_utilization(borrowers: DataFrame) -> DataFrame:
    out = default_rate_by(borrowers, F.col("revolving_utilization_bucket"), "revolving_utilization_bucket")
    return out.orderBy(business_order(F.col("revolving_utilization_bucket"), UTILIZATION_BANDS),
                       F.col("revolving_utilization_bucket"))


def default_rate_by_delinquency(borrowers: DataFrame) -> DataFrame:
    out = default_rate_by(borrowers, delinquency_bucket(F.col("prior_delinquency_count")),
                          "prior_delinquency_bucket")
    return out.orderBy(business_order(F.col("prior_delinquency_bucket"), DELINQUENCY_BUCKETS))


def default_rate_by_age_decade(borrowers: DataFrame) -> DataFrame:
    decade = (F.floor(F.col("age") / 10) * 10).cast("int")
    return default_rate_by(borrowers, decade, "age_decade_start").orderBy(F.col("age_decade_start").asc_nulls_first())


def avg_pti_by_status(borrowers: DataFrame) -> DataFrame:
    """Rows and mean ratio (4 places) per label; the mean skips NULL ratios."""
    return (labeled(borrowers).groupBy("serious_dlq_2yrs")
            .agg(F.count(F.lit(1)).alias("borrower_count"),
                 F.round(F.avg("payment_to_income_ratio"), 4).alias("avg_payment_to_income_ratio"))
            .orderBy("serious_dlq_2yrs"))


def median_pti_by_status(borrowers: DataFrame) -> DataFrame:
    """Exact median ratio per label; NULL for a label with no ratio."""
    rows = labeled(borrowers)
    labels = rows.select("serious_dlq_2yrs").distinct()
    med = (quantiles(rows, "payment_to_income_ratio", [0.5], ["serious_dlq_2yrs"])
           .select("serious_dlq_2yrs", F.col("value").alias("median_pti")))
    return join_on_keys(labels, med, ["serious_dlq_2yrs"]).orderBy("serious_dlq_2yrs")


def class_balance(borrowers: DataFrame) -> DataFrame:
    """Count and share of each label value among labeled rows."""
    counts = labeled(borrowers).groupBy("serious_dlq_2yrs").agg(F.count(F.lit(1)).alias("count"))
    share = F.col("count") / F.sum("count").over(Window.partitionBy())
    return counts.withColumn("share", share.cast("double")).orderBy("serious_dlq_2yrs")


def load_audit(raw: DataFrame, threshold: int = 200_000) -> DataFrame:
    """Row-count audit of the loaded population in one aggregation."""
    src = F.col("source_flag")
    out = raw.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count_if(src == LABELED).alias("train_rows"),
                  F.count_if(src == "test").alias("test_rows"),
                  F.count_if((src == "test") & F.col("serious_dlq_2yrs").isNull()).alias("test_null_label"))
    return out.withColumn("reaches_200k", F.col("total_rows") >= F.lit(threshold))


def key_violations(raw: DataFrame) -> DataFrame:
    """Keys that break (source_flag, id): NULL in either part, or repeated."""
    counts = raw.groupBy("source_flag", "id").agg(F.count(F.lit(1)).alias("occurrences"))
    null_key = F.col("source_flag").isNull() | F.col("id").isNull()
    return (counts.where(null_key | (F.col("occurrences") > 1))
            .select("source_flag", "id", "occurrences",
                    F.when(null_key, F.lit("null_key")).otherwise(F.lit("duplicate_key")).alias("reason")))
