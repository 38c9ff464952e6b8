"""Risk features on cleaned borrowers and model-ready projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bands import utilization_band, utilization_band_ordinal
from ..functions.numeric import clip
from ..schemas import BORROWERS_COLUMNS, CLASS_NAMES, LABELED, LATE_COUNT_COLUMNS, MODEL_FEATURES


def engineer_features(cleaned: DataFrame) -> DataFrame:
    """Add the three derived features, giving the 17-column borrowers table.

    * ``payment_to_income_ratio`` = (debt_ratio * income) / income, kept in
      that order of operations; NULL when income is 0 or missing.
    * ``prior_delinquency_count`` = sum of the three repaired late counts;
      NULL if any is NULL.
    * ``revolving_utilization_bucket`` from the capped utilization.
    """
    income = F.col("monthly_income")
    ratio = F.try_divide(F.col("debt_ratio") * income, income)
    a, b, c = (F.col(x) for x in LATE_COUNT_COLUMNS)
    out = cleaned.withColumns({
        "payment_to_income_ratio": ratio.cast("double"),
        "prior_delinquency_count": (a + b + c).cast("double"),
        "revolving_utilization_bucket": utilization_band(F.col("revolving_utilization")),
    })
    return out.select(*BORROWERS_COLUMNS)


def labeled(borrowers: DataFrame) -> DataFrame:
    """The labeled population (the ``train`` extract)."""
    return borrowers.where(F.col("source_flag") == LABELED)


def filter_source(borrowers: DataFrame, source_flag: str) -> DataFrame:
    """Rows of one source; Parquet partition pruning applies on stored tables."""
    return borrowers.where(F.col("source_flag") == source_flag)


def feature_columns() -> dict[str, F.Column]:
    """The fourteen model features as double expressions over borrowers, in model order."""
    cols = {}
    for f in MODEL_FEATURES:
        if f == "revolving_utilization_bucket_ord":
            cols[f] = utilization_band_ordinal(F.col("revolving_utilization_bucket"))
        else:
            cols[f] = F.col(f).cast("double")
    return cols


def model_features(borrowers: DataFrame) -> DataFrame:
    """Key, the fourteen model features as doubles in model order, and the label."""
    cols = [c.alias(f) for f, c in feature_columns().items()]
    return borrowers.select("source_flag", "id", *cols, F.col("serious_dlq_2yrs").cast("int"))


def feature_matrix(borrowers: DataFrame) -> DataFrame:
    """Model input for labeled borrowers; NULLs are kept for the imputer."""
    return model_features(labeled(borrowers))


def class_name(label) -> F.Column:
    mapping = F.create_map(*[x for k, v in sorted(CLASS_NAMES.items()) for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, label)


def clip_and_label(borrowers: DataFrame) -> DataFrame:
    """Plot-ready labeled rows: ratio clipped to [0, 5], count clipped at 10, class names."""
    rows = labeled(borrowers).where(F.col("payment_to_income_ratio").isNotNull()
                                    & F.col("serious_dlq_2yrs").isNotNull())
    return rows.select(
        "source_flag", "id",
        clip(F.col("payment_to_income_ratio"), 0.0, 5.0).alias("ratio_clipped"),
        clip(F.col("prior_delinquency_count"), upper=10.0).alias("delinquency_clipped"),
        class_name(F.col("serious_dlq_2yrs")).alias("class"),
    )
