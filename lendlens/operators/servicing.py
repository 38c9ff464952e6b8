"""Loan servicing from the repayment event feed.

The feed redelivers whole batches, so events are first made distinct by
``event_id``; statuses arrive in mixed case with stray blanks and are
normalised.  Installment state is a reduction: the latest valid event by
arrival (ties to the larger event id) describes an installment.  Because
that reduction is associative and commutative, merging new events into a
stored state gives the same table as recomputing from all events, in any
order and any number of times.

Borrower-level results pre-aggregate per loan before joining to loans and
per borrower before joining to borrower tiers, so a borrower or merchant
holding a large share of the rows never concentrates raw rows in one task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import whole_days
from ..schemas import REPAYMENT_COLUMNS, REPAYMENT_STATUSES, RISK_TIERS
from .ranking import global_row_number

# Servicing cut-off of the feed: events describe installments as of this instant.
SERVICING_CUTOFF = datetime(2026, 6, 30, 23, 59, 59, tzinfo=timezone.utc)
DAY_MICROS = 86_400_000_000
DEFAULT_DAYS_LATE = 90
LOOKBACK_DAYS = 730
MONTH_DAYS = 30

STATE_COLUMNS = ("loan_id", "installment_no", "due_at", "paid_at", "amount_due", "amount_paid", "status",
                 "last_event_id", "last_received_at")


def instant(ts: datetime) -> Column:
    """A timestamp literal for an exact instant, whatever the session time zone."""
    micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def normalize_status(status: Column) -> Column:
    return F.lower(F.trim(status))


def normalized_events(repayments: DataFrame) -> DataFrame:
    """All events, redelivered copies included, with the status normalised."""
    return repayments.withColumn("status", normalize_status(F.col("status"))).select(*REPAYMENT_COLUMNS)


def distinct_events(repayments: DataFrame) -> DataFrame:
    """One row per event id (copies share every value) with the status normalised."""
    return normalized_events(repayments.dropDuplicates(["event_id"]))


def validation_failures(events: DataFrame, loans: DataFrame) -> DataFrame:
    """(event_id, reason) for events naming an unknown loan or carrying a bad status."""
    known = loans.select("loan_id")
    unknown = (events.select("event_id", "loan_id").join(known, "loan_id", "left_anti")
               .select("event_id", F.lit("unknown_loan").alias("reason")))
    bad = (events.where(F.col("status").isNull() | ~F.col("status").isin(*REPAYMENT_STATUSES))
           .select("event_id", F.lit("bad_status").alias("reason")))
    return unknown.unionByName(bad)


def valid_events(events: DataFrame, loans: DataFrame) -> DataFrame:
    """Events with a known loan and one of the four statuses (semi join: no dedup needed)."""
    known = loans.select("loan_id")
    return (events.where(F.col("status").isin(*REPAYMENT_STATUSES))
            .join(known, "loan_id", "left_semi"))


def _latest(rows: DataFrame) -> DataFrame:
    """Latest row per installment by (last_received_at, last_event_id)."""
    payload = F.struct("last_received_at", "last_event_id", "due_at", "paid_at", "amount_due",
                       "amount_paid", "status")
    best = rows.groupBy("loan_id", "installment_no").agg(F.max(payload).alias("_s"))
    return best.select("loan_id", "installment_no", "_s.due_at", "_s.paid_at", "_s.amount_due",
                       "_s.amount_paid", "_s.status", "_s.last_event_id", "_s.last_received_at")


def events_as_state_rows(events: DataFrame) -> DataFrame:
    return events.select("loan_id", "installment_no", "due_at", "paid_at", "amount_due", "amount_paid",
                         "status", F.col("event_id").alias("last_event_id"),
                         F.col("received_at").alias("last_received_at"))


def installment_state(valid: DataFrame) -> DataFrame:
    """Current state of every installment from its valid events."""
    return _latest(events_as_state_rows(valid))


def merge_installment_state(state: DataFrame | None, valid: DataFrame) -> DataFrame:
    """Merge new valid events into a stored state table.

    An event older than the stored one never overwrites it, and merging the
    same events again changes nothing.
    """
    incoming = events_as_state_rows(valid)
    rows = incoming if state is None else state.select(*STATE_COLUMNS).unionByName(incoming)
    return _latest(rows)


HISTORY_COLUMNS = ("event_id", "status", "due_at", "paid_at", "amount_due", "amount_paid")


def merge_installment_history(history: DataFrame | None, valid: DataFrame) -> DataFrame:
    """Merge new valid events into a stored history of installment states.

    Each event starts a state (``valid_from``) that holds until the
    installment's next event arrives (``valid_to``, null for the last).  Of
    events that arrive at the same instant only the one with the largest id
    counts.  An event that arrives late splits the interval it falls into, and
    merging the same events again changes nothing.  An installment has few
    events, so each window is small.
    """
    keys = ["loan_id", "installment_no", "valid_from"]
    rows = valid.withColumnRenamed("received_at", "valid_from").select(*keys, *HISTORY_COLUMNS)
    if history is not None:
        rows = rows.unionByName(history.select(*keys, *HISTORY_COLUMNS))
    counting = rows.groupBy(*keys).agg(F.max(F.struct(*HISTORY_COLUMNS)).alias("e")).select(*keys, "e.*")
    following = F.lead("valid_from").over(Window.partitionBy("loan_id", "installment_no").orderBy("valid_from"))
    return counting.withColumn("valid_to", following).select(*keys, "valid_to", *HISTORY_COLUMNS)


def with_days_late(state: DataFrame, cutoff: datetime = SERVICING_CUTOFF) -> DataFrame:
    """Add ``settled`` (status paid) and ``days_late`` as of the cut-off."""
    t = instant(cutoff)
    settled = F.col("status") == "paid"
    late = F.when(settled, F.greatest(F.lit(0), whole_days(F.col("due_at"), F.col("paid_at")))) \
        .otherwise(whole_days(F.col("due_at"), t))
    return state.withColumn("settled", F.coalesce(settled, F.lit(False))).withColumn("days_late", late)


def delinquency_counts(state: DataFrame, loans: DataFrame, cutoff: datetime = SERVICING_CUTOFF,
                       lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per borrower: 30-59, 60-89 and 90+ days-late installments over the look-back window."""
    t = instant(cutoff)
    start = F.timestamp_micros(F.unix_micros(t) - F.lit(lookback_days * DAY_MICROS))
    inst = with_days_late(state, cutoff).where((F.col("due_at") > start) & (F.col("due_at") <= t))
    d = F.col("days_late")
    per_loan = inst.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("installments"),
        F.count_if((d >= 30) & (d < 60)).alias("times_30_59"),
        F.count_if((d >= 60) & (d < 90)).alias("times_60_89"),
        F.count_if(d >= 90).alias("times_90_plus"))
    joined = per_loan.join(loans.select("loan_id", "source_flag", "borrower_id"), "loan_id")
    return joined.groupBy("source_flag", "borrower_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("installments", "times_30_59", "times_60_89", "times_90_plus")])


def default_durations(state: DataFrame, loans: DataFrame, cutoff: datetime = SERVICING_CUTOFF,
                      default_days: int = DEFAULT_DAYS_LATE, month_days: int = MONTH_DAYS) -> DataFrame:
    """Per loan with installments: first 90-days-late default and months to it (or to the cut-off)."""
    inst = with_days_late(state, cutoff)
    default_at = F.timestamp_micros(F.unix_micros(F.col("due_at")) + F.lit(default_days * DAY_MICROS))
    per_loan = inst.groupBy("loan_id").agg(
        F.min(F.when(F.col("days_late") >= default_days, default_at)).alias("default_at"))
    joined = per_loan.join(loans.select("loan_id", "source_flag", "borrower_id", "originated_at",
                                        "merchant_id"), "loan_id")
    event = F.col("default_at").isNotNull()
    end = F.when(event, F.col("default_at")).otherwise(instant(cutoff))
    months = F.floor(whole_days(F.col("originated_at"), end) / F.lit(month_days)).cast("int")
    return joined.select("loan_id", "source_flag", "borrower_id", event.cast("int").alias("event"),
                         months.alias("duration_months"), "merchant_id")


def merchant_delinquency(durations: DataFrame) -> DataFrame:
    """Observed default rate of loans per merchant (NULL merchant as one group)."""
    out = durations.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("event").cast("long").alias("defaulted_loans"))
    return out.withColumn("default_rate", (F.col("defaulted_loans") / F.col("loans")).cast("double")) \
        .orderBy(F.col("loans").desc(), "merchant_id")


def durations_by_tier(durations: DataFrame, tiers: DataFrame) -> DataFrame:
    """(risk_tier, duration_months, event) counts: loans pre-aggregated per borrower, then tiered."""
    per_borrower = durations.groupBy("source_flag", "borrower_id", "duration_months", "event").agg(
        F.count(F.lit(1)).alias("loans"))
    t = tiers.where(F.col("risk_tier").isNotNull()).select(
        "source_flag", F.col("id").alias("borrower_id"), "risk_tier")
    return per_borrower.join(t, ["source_flag", "borrower_id"])


def collections_queue(state: DataFrame, loans: DataFrame, tiers: DataFrame,
                      cutoff: datetime = SERVICING_CUTOFF) -> DataFrame:
    """Borrowers with unpaid past-due installments, riskiest tier and largest arrears first.

    Arrears are added as decimals, so equal arrears tie exactly in any order of adding.
    """
    t = instant(cutoff)
    overdue = with_days_late(state, cutoff).where(~F.col("settled") & (F.col("due_at") < t))
    per_loan = overdue.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("amount_due") - F.coalesce(F.col("amount_paid"), F.lit(0.0))).cast("decimal(20,6)")).alias("amt"),
        F.max("days_late").alias("mx"))
    per_borrower = (per_loan.join(loans.select("loan_id", "source_flag", "borrower_id"), "loan_id")
                    .groupBy("source_flag", "borrower_id")
                    .agg(F.sum("n").cast("long").alias("overdue_installments"),
                         F.sum("amt").alias("overdue_amount"),
                         F.max("mx").cast("int").alias("max_days_late")))
    tier = tiers.select("source_flag", F.col("id").alias("borrower_id"), "risk_tier")
    rows = per_borrower.join(tier, ["source_flag", "borrower_id"], "left")
    priority = F.coalesce(F.array_position(F.array(*[F.lit(x) for x in reversed(RISK_TIERS)]),
                                           F.col("risk_tier")), F.lit(len(RISK_TIERS) + 1))
    rows = rows.withColumn("_priority", priority)
    order = [F.col("_priority").asc(), F.col("overdue_amount").desc(), F.col("source_flag").asc(),
             F.col("borrower_id").asc()]
    ranked = global_row_number(rows, order, "queue_rank")
    return ranked.select(F.col("queue_rank").cast("long"), "source_flag", "borrower_id", "risk_tier",
                         "overdue_installments", F.col("overdue_amount").cast("double").alias("overdue_amount"),
                         "max_days_late").orderBy("queue_rank")
