"""Declared schemas and business domains.

Extracts are always read with these schemas, never inferred.  The
ordered label tuples below are the business orders reports sort by.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw borrower extract columns, in delivery order.
EXTRACT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("serious_dlq_2yrs", T.IntegerType()),
    T.StructField("revolving_utilization", T.DoubleType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("times_30_59_days_late", T.IntegerType()),
    T.StructField("debt_ratio", T.DoubleType()),
    T.StructField("monthly_income", T.DoubleType()),
    T.StructField("num_open_credit_lines", T.IntegerType()),
    T.StructField("times_90_days_late", T.IntegerType()),
    T.StructField("num_real_estate_loans", T.IntegerType()),
    T.StructField("times_60_89_days_late", T.IntegerType()),
    T.StructField("num_dependents", T.DoubleType()),
])
EXTRACT_COLUMNS = tuple(f.name for f in EXTRACT_SCHEMA.fields)
DOUBLE_EXTRACT_COLUMNS = tuple(f.name for f in EXTRACT_SCHEMA.fields
                               if isinstance(f.dataType, T.DoubleType))

# The cleaned and feature-engineered borrowers table (17 columns).
BORROWERS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("serious_dlq_2yrs", T.IntegerType()),
    T.StructField("revolving_utilization", T.DoubleType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("times_30_59_days_late", T.DoubleType()),
    T.StructField("debt_ratio", T.DoubleType()),
    T.StructField("monthly_income", T.DoubleType()),
    T.StructField("num_open_credit_lines", T.IntegerType()),
    T.StructField("times_90_days_late", T.DoubleType()),
    T.StructField("num_real_estate_loans", T.IntegerType()),
    T.StructField("times_60_89_days_late", T.DoubleType()),
    T.StructField("num_dependents", T.DoubleType()),
    T.StructField("source_flag", T.StringType()),
    T.StructField("late_payment_code_artifact", T.IntegerType()),
    T.StructField("payment_to_income_ratio", T.DoubleType()),
    T.StructField("prior_delinquency_count", T.DoubleType()),
    T.StructField("revolving_utilization_bucket", T.StringType()),
])
BORROWERS_COLUMNS = tuple(f.name for f in BORROWERS_SCHEMA.fields)
KEY = ("source_flag", "id")

LOANS_SCHEMA = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("borrower_id", T.LongType()),
    T.StructField("source_flag", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("originated_at", T.TimestampType()),
    T.StructField("principal", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("n_installments", T.IntegerType()),
    T.StructField("period_days", T.IntegerType()),
])

REPAYMENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("installment_no", T.IntegerType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("due_at", T.TimestampType()),
    T.StructField("paid_at", T.TimestampType()),
    T.StructField("amount_due", T.DoubleType()),
    T.StructField("amount_paid", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])
REPAYMENT_COLUMNS = tuple(f.name for f in REPAYMENTS_SCHEMA.fields)

SCENARIOS_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.IntegerType()),
    T.StructField("scenario_name", T.StringType()),
    T.StructField("success_rate", T.DoubleType()),
    T.StructField("contact_fraction", T.DoubleType()),
    T.StructField("cost_per_attempt", T.DoubleType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("loss_given_default", T.DoubleType()),
])

# Source tags of the two extracts.
LABELED = "train"
UNLABELED = "test"

# Revolving-utilization bands, in business order.
UTILIZATION_BANDS = ("Low (<30%)", "Medium (30-70%)", "High (>70%)")
# Age bands used to group incomes for imputation, youngest first.
AGE_BANDS = ("under_30", "30_44", "45_59", "60_plus")
# Prior-delinquency report buckets, in order.
DELINQUENCY_BUCKETS = ("0", "1-2", "3-5", "6+")
# Risk tiers from least to most risky.
RISK_TIERS = ("Low", "Medium", "High")
# Collections funnel stages, in order.
FUNNEL_STAGES = ("flagged", "contacted", "recovered", "written_off")
# Reporting codes in the late-payment counts that mean "not reported".
SENTINEL_CODES = (96, 98)
# The three late-payment count columns.
LATE_COUNT_COLUMNS = ("times_30_59_days_late", "times_60_89_days_late", "times_90_days_late")
# Class names used on plots.
CLASS_NAMES = {0: "Non-default", 1: "Default"}
# Repayment statuses the servicer may send.
REPAYMENT_STATUSES = ("paid", "partial", "missed", "reversed")

# The fourteen model features, in model order.
MODEL_FEATURES = (
    "revolving_utilization", "age", "times_30_59_days_late", "debt_ratio",
    "monthly_income", "num_open_credit_lines", "times_90_days_late",
    "num_real_estate_loans", "times_60_89_days_late", "num_dependents",
    "late_payment_code_artifact", "payment_to_income_ratio",
    "prior_delinquency_count", "revolving_utilization_bucket_ord",
)
# Features whose standing in the boosted model is tracked.
WATCHED_FEATURES = (
    "payment_to_income_ratio", "prior_delinquency_count",
    "revolving_utilization", "revolving_utilization_bucket_ord",
)
# Columns of the correlation study: label first, then ten borrower columns.
CORRELATION_COLUMNS = (
    "serious_dlq_2yrs", "payment_to_income_ratio", "prior_delinquency_count",
    "revolving_utilization", "age", "times_30_59_days_late", "debt_ratio",
    "monthly_income", "num_open_credit_lines", "times_90_days_late",
    "times_60_89_days_late", "num_dependents",
)
