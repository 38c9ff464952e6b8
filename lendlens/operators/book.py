"""Loan-book reports on installment state: roll rates, vintage curves, observed recovery.

A loan has a handful of installments, so its history fits one array and every
month end is judged inside the loan's own row.  Everything after that works on
counts per month, cohort or tier.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import whole_days
from .servicing import MONTH_DAYS, SERVICING_CUTOFF, instant, utc_date, with_days_late

LATE_DAYS = 30


def month_ends(first: datetime, last: datetime) -> list[datetime]:
    """The last second (UTC) of every month from that of ``first`` to that of ``last``."""
    found, month = [], first.year * 12 + first.month
    while month <= last.year * 12 + last.month:
        found.append(datetime(month // 12, month % 12 + 1, 1, tzinfo=timezone.utc) - timedelta(seconds=1))
        month += 1
    return found


def _delinquency_state(installments: Column, wanted: Column, at: Column) -> Column:
    """State of a loan at the instant ``at`` from its installments."""
    unsettled = F.filter(installments, lambda i: ~(i["paid"] & (i["paid_at"].isNull() | (i["paid_at"] <= at))))
    oldest = F.array_min(F.transform(unsettled, lambda i: i["due_at"]))
    days = whole_days(oldest, at)
    return (F.when(F.size(installments) - F.size(unsettled) >= wanted, "paid_off")
            .when(days >= 90, "90+").when(days >= 60, "60-89").when(days >= 30, "30-59").otherwise("current"))


def loan_states(state: DataFrame, loans: DataFrame, ends: Sequence[datetime]) -> DataFrame:
    """``loan_id``, ``month_end``, ``from_state`` (null at its first) and ``to_state`` of every loan at every month end."""
    paid = F.struct("due_at", "paid_at", (F.col("status") == "paid").alias("paid"))
    history = state.groupBy("loan_id").agg(F.collect_list(paid).alias("installments"))
    book = loans.select("loan_id", "originated_at", "n_installments").join(history, "loan_id", "left")
    none = F.array().cast(history.schema["installments"].dataType)
    points = F.array(*[F.struct(F.lit(e.date()).alias("month_end"), instant(e).alias("at")) for e in ends])
    states = F.transform(F.filter(points, lambda p: p["at"] >= F.col("originated_at")), lambda p: F.struct(
        p["month_end"].alias("month_end"),
        _delinquency_state(F.coalesce("installments", none), F.col("n_installments"), p["at"]).alias("state")))
    rows = book.select("loan_id", states.alias("states")).select("loan_id", "states", F.posexplode("states").alias("n", "now"))
    return rows.select("loan_id", "now.month_end", F.get("states", F.col("n") - 1)["state"].alias("from_state"),
                       F.col("now.state").alias("to_state"))


def roll_rates(states: DataFrame) -> DataFrame:
    """Loans making each move from one month end to the next, and their share of the state they left."""
    moves = states.where(F.col("from_state").isNotNull()).groupBy("month_end", "from_state", "to_state").agg(
        F.count(F.lit(1)).alias("loans"))
    left = F.sum("loans").over(Window.partitionBy("month_end", "from_state"))
    return moves.withColumn("share", F.col("loans") / left).orderBy("month_end", "from_state", "to_state")


def vintage_curves(loans: DataFrame, durations: DataFrame, cutoff: datetime = SERVICING_CUTOFF) -> DataFrame:
    """Defaulted share of principal per origination month and plan length, by months on book.

    ``durations`` has ``loan_id``, ``event`` and ``duration_months``; loans
    it lacks have not defaulted.  A curve ends where the youngest loan of its
    cohort does.
    """
    cohort = ["cohort_month", "n_installments"]
    lost = durations.where("event = 1").select("loan_id", F.greatest(F.lit(0), "duration_months").alias("month"))
    book = loans.join(lost, "loan_id", "left").select(
        F.trunc(utc_date(F.col("originated_at")), "month").alias("cohort_month"), "n_installments", "month",
        F.coalesce("principal", F.lit(0.0)).alias("principal"),
        F.floor(whole_days(F.col("originated_at"), instant(cutoff)) / MONTH_DAYS).cast("int").alias("age"))
    months = book.groupBy(*cohort, "month").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("principal").alias("principal"), F.min("age").alias("age"))
    # a cohort has at most one entry per month on book
    curves = months.groupBy(*cohort).agg(
        F.sum("loans").alias("loans"), F.sum("principal").alias("cohort_principal"), F.min("age").alias("last"),
        F.sort_array(F.collect_list(F.when(F.col("month").isNotNull(), F.struct("month", "principal")))).alias("lost"))
    grid = curves.where("last >= 0").withColumn("months_on_book", F.explode(F.sequence(F.lit(0), F.col("last"))))
    defaulted = F.aggregate(F.filter("lost", lambda x: x["month"] <= F.col("months_on_book")), F.lit(0.0),
                            lambda total, x: total + x["principal"])
    return grid.select(*cohort, "months_on_book", "loans", "cohort_principal", defaulted.alias("defaulted_principal")).withColumn(
        "default_share", F.try_divide("defaulted_principal", "cohort_principal")).orderBy(*cohort, "months_on_book")


def recovery_by_tier(state: DataFrame, loans: DataFrame, tiers: DataFrame, assumed_success_rate: float) -> DataFrame:
    """What was paid on installments at least ``LATE_DAYS`` late, per risk tier of their borrower (null if it has none)."""
    sums = ["late_installments", "late_amount", "recovered_installments", "recovered_amount"]
    per_loan = with_days_late(state).where(F.col("days_late") >= LATE_DAYS).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias(sums[0]), F.sum("amount_due").alias(sums[1]), F.count_if("settled").alias(sums[2]),
        F.sum(F.coalesce("amount_paid", F.lit(0.0))).alias(sums[3]))
    borrower = ["source_flag", "borrower_id"]
    per_borrower = per_loan.join(loans.select("loan_id", *borrower), "loan_id").groupBy(*borrower).agg(
        *[F.sum(c).alias(c) for c in sums])
    tier = tiers.select("source_flag", F.col("id").alias("borrower_id"), "risk_tier")
    out = per_borrower.join(tier, borrower, "left").groupBy("risk_tier").agg(*[F.sum(c).alias(c) for c in sums])
    return out.select("risk_tier", *sums, F.try_divide("recovered_amount", "late_amount").alias("recovery_rate"),
                      F.lit(float(assumed_success_rate)).alias("assumed_success_rate"))


def open_loans(states: DataFrame, state: DataFrame, loans: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Every loan with its state at both month ends, whether it was 90 days late between them, and its balance.

    ``states`` is from ``loan_states``.  The balance is the principal less
    what was paid, at least 0.
    """
    day = F.col("month_end")
    seen = states.groupBy("loan_id").agg(
        F.max(F.when(day == F.lit(end.date()), F.col("to_state"))).alias("state"),
        F.max(F.when(day == F.lit(start.date()), F.col("to_state"))).alias("state_before"),
        F.bool_or((F.col("to_state") == "90+") & day.between(start.date(), end.date())).alias("defaulted"))
    paid = F.when(F.col("status") == "paid", F.col("amount_due")).when(F.col("status") == "partial", F.col("amount_paid"))
    settled = state.groupBy("loan_id").agg(F.sum(paid).alias("paid"))
    return loans.select("loan_id", "n_installments", "principal").join(seen, "loan_id").join(settled, "loan_id", "left").select(
        "loan_id", "n_installments", "state", "state_before", "defaulted",
        F.greatest(F.lit(0.0), F.col("principal") - F.coalesce("paid", F.lit(0.0))).alias("balance"))


def default_rates(book: DataFrame) -> DataFrame:
    """Share of the loans in each state a year ago that have been 90 days late since, by plan length."""
    return book.where("state_before is not null").groupBy("n_installments", F.col("state_before").alias("state")).agg(
        F.count(F.lit(1)).alias("observed_loans"), F.avg(F.col("defaulted").cast("int")).alias("default_rate"))


def provisions(book: DataFrame, loss_given_default: float) -> DataFrame:
    """Every open loan's balance and expected loss over the next year; null if no loan like it was observed."""
    rates = F.broadcast(default_rates(book))  # a row per plan length and state
    return book.where("state <> 'paid_off'").join(rates, ["n_installments", "state"], "left").select(
        "loan_id", "n_installments", "state", "balance", F.coalesce("observed_loans", F.lit(0)).alias("observed_loans"), "default_rate",
        (F.col("balance") * F.col("default_rate") * F.lit(float(loss_given_default))).alias("provision"))
