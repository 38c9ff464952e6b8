"""The fixed scorecard: a transparent stand-in for a trained model.

It lets everything downstream of a score (tiers, metrics, survival,
economics) run and be checked without a fitted model.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scorecard_points(prior_delinquency_count: Column, revolving_utilization: Column,
                     age: Column) -> Column:
    """z = 5 + 60 * delinquencies + floor(120 * utilization) + floor((100 - age) / 4)."""
    return (F.lit(5) + F.lit(60) * prior_delinquency_count
            + F.floor(F.lit(120) * revolving_utilization)
            + F.floor((F.lit(100) - age) / F.lit(4)))


def scorecard_probability(prior_delinquency_count: Column | None = None,
                          revolving_utilization: Column | None = None,
                          age: Column | None = None) -> Column:
    """S = z / (z + 200); NULL when any input is NULL."""
    z = scorecard_points(
        prior_delinquency_count if prior_delinquency_count is not None else F.col("prior_delinquency_count"),
        revolving_utilization if revolving_utilization is not None else F.col("revolving_utilization"),
        age if age is not None else F.col("age"),
    ).cast("double")
    return F.try_divide(z, z + F.lit(200.0))
