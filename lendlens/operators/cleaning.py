"""Borrower cleaning: statistics passes and their application.

All statistics are computed over both extracts together, as exact quantiles
of several columns at once (age median, income median, the two caps, the
three late-count medians and the income medians per age band of the repaired
age) plus one count for the dependents mode.  Like an MLlib estimator, fitting
returns a small model of numbers that is applied to rows as literals, can be
stored as a one-row table, and re-applied to new rows (a stream, a later
extract) without refitting.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.bands import age_band, age_band_of
from ..schemas import AGE_BANDS, LATE_COUNT_COLUMNS, SENTINEL_CODES
from .ranking import column_quantiles, mode_from_counts, quantiles, value_counts

CAP_QUANTILE = 0.99
NULL_BAND_KEY = "__null__"  # map key standing for the NULL age band

# Statistic fields of the one-row cleaning table, in order.
STAT_FIELDS = (
    "age_median", "income_median", "dependents_mode", "debt_ratio_cap",
    "revolving_utilization_cap", "times_30_59_days_late_median",
    "times_60_89_days_late_median", "times_90_days_late_median",
)


def _not_sentinel(col: Column) -> Column:
    return F.when(~col.isin(*SENTINEL_CODES), col)


def _statistic_inputs() -> list[tuple[str, Column]]:
    """(statistic name, value column) pairs of the first pass."""
    pairs = [
        ("age_median", F.when(F.col("age") != 0, F.col("age"))),
        ("income_median", F.col("monthly_income")),
        ("debt_ratio_cap", F.col("debt_ratio")),
        ("revolving_utilization_cap", F.col("revolving_utilization")),
    ]
    pairs += [(f"{c}_median", _not_sentinel(F.col(c))) for c in LATE_COUNT_COLUMNS]
    return pairs


def statistic_names() -> list[str]:
    """Names of the medians and caps over whole columns, as ``statistic_values`` gives them without bands."""
    return [name for name, _ in _statistic_inputs()]


def _band_inputs() -> list[tuple[str, Column]]:
    """(statistic name, income) pairs for the age-band income medians.

    Zero ages are repaired to the age median, whose band is not known until
    the statistics are in.  So each band is measured twice in the same
    pass: ``band:<b>`` over rows of valid age in band b, and ``bandz:<b>``
    over those rows plus every zero-age row.  The band the age median falls
    in takes its ``bandz`` median, the others their ``band`` median; NULL
    ages form their own band.
    """
    age, income = F.col("age"), F.col("monthly_income")
    band = age_band(age)
    pairs = [(f"band:{NULL_BAND_KEY}", F.when(age.isNull(), income))]
    for b in AGE_BANDS:
        pairs.append((f"band:{b}", F.when((age != 0) & (band == F.lit(b)), income)))
        pairs.append((f"bandz:{b}", F.when((age == 0) | (band == F.lit(b)), income)))
    return pairs


def statistic_values(raw: DataFrame, with_bands: bool = True) -> DataFrame:
    """Long table (stat, v) of the values each quantile statistic is taken over."""
    pairs = _statistic_inputs() + (_band_inputs() if with_bands else [])
    structs = [F.struct(F.lit(name).alias("stat"), col.cast("double").alias("v")) for name, col in pairs]
    return raw.select(F.inline(F.array(*structs))).where(F.col("v").isNotNull())


def first_pass_statistics(raw: DataFrame, cap_quantile: float = CAP_QUANTILE) -> dict[str, float]:
    """Every cleaning statistic by its name; one with no values is absent.

    The medians, both caps and the band-income medians (see ``_band_inputs``)
    are found together, without making a row of each value; the mode is a
    two-level count.
    """
    inputs = dict(_statistic_inputs() + _band_inputs())
    wanted = {name: [float(cap_quantile) if name.endswith("_cap") else 0.5] for name in inputs}
    found = {name: value for (name, _), value in column_quantiles(raw, inputs, wanted)[0].items()}
    mode = mode_from_counts(value_counts(raw, "num_dependents", (), "n"), "num_dependents").first()["mode"]
    return found if mode is None else found | {"dependents_mode": float(mode)}


def repair_age(age: Column, age_median: Column) -> Column:
    """Zero ages become the median of valid ages (stay 0 if there is none)."""
    return F.when(age == 0, F.coalesce(age_median, age.cast("double"))).otherwise(age).cast("double")


def band_key(band: Column) -> Column:
    return F.coalesce(band, F.lit(NULL_BAND_KEY))


def income_band_medians(raw: DataFrame, age_median: float | None) -> DataFrame:
    """Per age band of the repaired age: (age_band, income median)."""
    median = F.lit(age_median).cast("double")
    banded = raw.select(age_band(repair_age(F.col("age"), median)).alias("age_band"), F.col("monthly_income"))
    return (quantiles(banded, "monthly_income", [0.5], ["age_band"])
            .select("age_band", F.col("value").alias("income_median")))


@dataclass(frozen=True)
class CleaningModel:
    """Fitted cleaning statistics, applicable to any rows of the extract schema.

    ``values`` holds the fields of ``STAT_FIELDS`` and
    ``income_band_medians`` (band label, or ``NULL_BAND_KEY`` for a NULL
    age, to median).  It is a handful of numbers: storing it as a one-row
    table and applying it to a stream or a later extract needs no refit.
    """

    values: Mapping[str, Any]

    def struct(self) -> Column:
        return literal_statistics(self.values)

    def transform(self, raw: DataFrame) -> DataFrame:
        return apply_cleaning(raw, self.struct())

    def to_frame(self, spark) -> DataFrame:
        """The statistics as a one-row table (for storage)."""
        return spark.range(1).select(self.struct().alias("st")).select("st.*")

    @classmethod
    def from_frame(cls, table: DataFrame) -> "CleaningModel":
        row = table.first().asDict(recursive=True)
        return cls({**{f: row.get(f) for f in STAT_FIELDS},
                    "income_band_medians": dict(row.get("income_band_medians") or {})})


def fit_cleaning(raw: DataFrame, cap_quantile: float = CAP_QUANTILE) -> CleaningModel:
    """Fit the cleaning statistics over ``raw`` (both sources together).

    Exact quantiles and one mode count; only the resulting statistics (a few
    dozen numbers) come back to the driver.
    """
    found = first_pass_statistics(raw, cap_quantile)
    values: dict[str, Any] = {f: found.get(f) for f in STAT_FIELDS}
    zero_band = age_band_of(values["age_median"] if values["age_median"] is not None else 0.0)
    medians = {}
    for b in (*AGE_BANDS, NULL_BAND_KEY):
        m = found.get(f"bandz:{b}") if b == zero_band else found.get(f"band:{b}")
        if m is not None:
            medians[b] = m
    values["income_band_medians"] = medians
    return CleaningModel(values)


def literal_statistics(values: Mapping[str, Any]) -> Column:
    """The cleaning table from stored values, as a literal struct.

    The same struct serves batch jobs and streams that apply statistics
    frozen by an earlier batch run.
    """
    fields = [F.lit(None if values.get(f) is None else float(values[f])).cast("double").alias(f)
              for f in STAT_FIELDS]
    medians = values.get("income_band_medians") or {}
    if medians:
        band_map = F.create_map(*[x for k, v in sorted(medians.items())
                                  for x in (F.lit(k), F.lit(None if v is None else float(v)).cast("double"))])
    else:
        band_map = F.create_map().cast("map<string,double>")
    return F.struct(*fields, band_map.alias("income_band_medians"))


def apply_cleaning(raw: DataFrame, st: Column) -> DataFrame:
    """Apply every rule, in order, given the statistics struct ``st``.

    Output: the raw columns cleaned (age and the late counts as doubles,
    since a median may be fractional) plus ``late_payment_code_artifact``.
    Every row is kept.
    """
    df = raw.withColumn("_st", st)
    s = F.col("_st")
    age = repair_age(F.col("age"), s.getField("age_median"))
    band_med = F.try_element_at(s.getField("income_band_medians"), band_key(age_band(age)))
    income = F.coalesce(F.col("monthly_income"), band_med, s.getField("income_median"))
    dependents = F.coalesce(F.col("num_dependents"), s.getField("dependents_mode"))

    def capped(name: str) -> Column:
        cap = s.getField(f"{name}_cap")
        return F.when(F.col(name) > cap, cap).otherwise(F.col(name)).cast("double")

    def repaired(name: str) -> Column:
        return (F.when(F.col(name).isin(*SENTINEL_CODES), s.getField(f"{name}_median"))
                .otherwise(F.col(name)).cast("double"))

    artifact = F.lit(False)
    for c in LATE_COUNT_COLUMNS:
        artifact = artifact | F.coalesce(F.col(c).isin(*SENTINEL_CODES), F.lit(False))

    return df.select(
        F.col("id"), F.col("serious_dlq_2yrs"),
        capped("revolving_utilization").alias("revolving_utilization"),
        age.alias("age"),
        repaired("times_30_59_days_late").alias("times_30_59_days_late"),
        capped("debt_ratio").alias("debt_ratio"),
        income.cast("double").alias("monthly_income"),
        F.col("num_open_credit_lines"),
        repaired("times_90_days_late").alias("times_90_days_late"),
        F.col("num_real_estate_loans"),
        repaired("times_60_89_days_late").alias("times_60_89_days_late"),
        dependents.cast("double").alias("num_dependents"),
        F.col("source_flag"),
        artifact.cast("int").alias("late_payment_code_artifact"),
    )


def clean_borrowers(raw: DataFrame, cap_quantile: float = CAP_QUANTILE) -> DataFrame:
    """Fit the cleaning statistics on ``raw`` and apply them to it."""
    return fit_cleaning(raw, cap_quantile).transform(raw)


# Single-rule views, each over the raw population with both sources.

def impute_invalid_age(raw: DataFrame, model: CleaningModel | None = None) -> DataFrame:
    """Zero ages replaced by the median of the other known ages."""
    st = (model or fit_cleaning(raw)).struct()
    return raw.select("source_flag", "id",
                      repair_age(F.col("age"), st.getField("age_median")).alias("age_clean"),
                      F.coalesce(F.col("age") == 0, F.lit(False)).alias("age_was_zero"))


def impute_group_median(raw: DataFrame, model: CleaningModel | None = None) -> DataFrame:
    """Missing income filled by its age band's median, else the global median."""
    st = (model or fit_cleaning(raw)).struct()
    age = repair_age(F.col("age"), st.getField("age_median"))
    band = age_band(age)
    band_med = F.try_element_at(st.getField("income_band_medians"), band_key(band))
    return raw.select("source_flag", "id", band.alias("age_band"),
                      F.coalesce(F.col("monthly_income"), band_med,
                                 st.getField("income_median")).alias("income_clean"),
                      F.col("monthly_income").isNull().alias("was_filled"))


def impute_mode(raw: DataFrame, model: CleaningModel | None = None) -> DataFrame:
    """Missing dependents filled with the most frequent value (smallest on a tie)."""
    st = (model or fit_cleaning(raw)).struct()
    return raw.select("source_flag", "id",
                      F.coalesce(F.col("num_dependents"), st.getField("dependents_mode")).alias("dependents_clean"),
                      F.col("num_dependents").isNull().alias("was_filled"))


def cap_at_quantile(raw: DataFrame, cap_quantile: float = CAP_QUANTILE,
                    model: CleaningModel | None = None) -> DataFrame:
    """Debt ratio and utilization capped at their own upper quantile."""
    st = (model or fit_cleaning(raw, cap_quantile)).struct()
    out = []
    for name in ("debt_ratio", "revolving_utilization"):
        cap = st.getField(f"{name}_cap")
        out.append(F.when(F.col(name) > cap, cap).otherwise(F.col(name)).alias(name))
    return raw.select("source_flag", "id", *out)


def replace_sentinels(raw: DataFrame, model: CleaningModel | None = None) -> DataFrame:
    """Codes 96 and 98 replaced by the column's median of real values, rows flagged."""
    cleaned = apply_cleaning(raw, (model or fit_cleaning(raw)).struct())
    return cleaned.select("source_flag", "id", "times_30_59_days_late", "times_60_89_days_late",
                          "times_90_days_late", "late_payment_code_artifact")


def cleaning_audit(raw: DataFrame, cap_quantile: float = CAP_QUANTILE,
                   model: CleaningModel | None = None) -> DataFrame:
    """Per rule: rows changed, the statistic used, maxima before and after capping."""
    st = (model or fit_cleaning(raw, cap_quantile)).struct()
    df = raw.withColumn("_st", st)
    s = F.col("_st")

    def above(name: str) -> Column:
        return F.count_if(F.col(name) > s.getField(f"{name}_cap"))

    def capped_max(name: str) -> Column:
        cap = s.getField(f"{name}_cap")
        return F.max(F.when(F.col(name) > cap, cap).otherwise(F.col(name)))

    sums = df.agg(
        F.first(s).alias("st"),
        F.count_if(F.col("age") == 0).alias("age_zero"),
        F.count_if(F.col("monthly_income").isNull()).alias("income_null"),
        F.count_if(F.col("num_dependents").isNull()).alias("dependents_null"),
        above("debt_ratio").alias("dr_above"), above("revolving_utilization").alias("ru_above"),
        F.max("debt_ratio").alias("dr_max"), capped_max("debt_ratio").alias("dr_max_after"),
        F.max("revolving_utilization").alias("ru_max"),
        capped_max("revolving_utilization").alias("ru_max_after"),
        *[F.count_if(F.col(c).isin(*SENTINEL_CODES)).alias(f"{c}_codes") for c in LATE_COUNT_COLUMNS],
    )
    null = F.lit(None).cast("double")

    def row(rule: str, column: str, changed: str, stat: str, mx: Column = null, mx_after: Column = null):
        return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                        F.col(changed).cast("long").alias("rows_changed"),
                        F.col("st").getField(stat).cast("double").alias("statistic"),
                        mx.cast("double").alias("max_before"), mx_after.cast("double").alias("max_after"))

    rows = [
        row("impute_invalid_age", "age", "age_zero", "age_median"),
        row("impute_group_median", "monthly_income", "income_null", "income_median"),
        row("impute_mode", "num_dependents", "dependents_null", "dependents_mode"),
        row("cap_at_quantile", "debt_ratio", "dr_above", "debt_ratio_cap", F.col("dr_max"), F.col("dr_max_after")),
        row("cap_at_quantile", "revolving_utilization", "ru_above", "revolving_utilization_cap",
            F.col("ru_max"), F.col("ru_max_after")),
    ] + [row("replace_sentinels", c, f"{c}_codes", f"{c}_median") for c in LATE_COUNT_COLUMNS]
    return sums.select(F.inline(F.array(*rows)))
