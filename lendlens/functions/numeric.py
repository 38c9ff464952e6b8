"""Null-safe numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; Spark otherwise treats NaN as an ordinary value."""
    return F.nanvl(col, F.lit(None).cast("double"))


def clip(col: Column, lower: float | None = None, upper: float | None = None) -> Column:
    """Limit a value to [lower, upper], keeping NULL as NULL.

    ``least``/``greatest`` skip NULLs, which would turn a missing value into
    the bound, so the comparisons are spelled out.
    """
    out = col
    if upper is not None:
        out = F.when(out > F.lit(upper), F.lit(upper)).otherwise(out)
    if lower is not None:
        out = F.when(out < F.lit(lower), F.lit(lower)).otherwise(out)
    return out


def rate_pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """100 * num / den, rounded half away from zero."""
    return F.round(F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double")), places)


def whole_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end`` (floor of 24-hour periods)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")
