"""Band labels and business ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import AGE_BANDS, DELINQUENCY_BUCKETS, UTILIZATION_BANDS


def age_band(age: Column) -> Column:
    """Left-closed age bands at 30, 45 and 60; NULL age stays NULL."""
    return (F.when(age < 30, F.lit(AGE_BANDS[0]))
            .when(age < 45, F.lit(AGE_BANDS[1]))
            .when(age < 60, F.lit(AGE_BANDS[2]))
            .when(age.isNotNull(), F.lit(AGE_BANDS[3])))


def age_band_of(age: float | None) -> str | None:
    """The age band of one value (the same rule as ``age_band``)."""
    if age is None:
        return None
    for limit, label in zip((30, 45, 60), AGE_BANDS):
        if age < limit:
            return label
    return AGE_BANDS[3]


def utilization_band(util: Column) -> Column:
    """Low below 0.30, Medium below 0.70, High otherwise; 0.70 exactly is High."""
    return (F.when(util < 0.30, F.lit(UTILIZATION_BANDS[0]))
            .when(util < 0.70, F.lit(UTILIZATION_BANDS[1]))
            .when(util.isNotNull(), F.lit(UTILIZATION_BANDS[2])))


def utilization_band_ordinal(band: Column) -> Column:
    """0.0, 1.0, 2.0 for the three bands; anything else is NULL."""
    mapping = F.create_map(*[x for i, b in enumerate(UTILIZATION_BANDS)
                             for x in (F.lit(b), F.lit(float(i)))])
    return F.try_element_at(mapping, band)


def delinquency_bucket(count: Column) -> Column:
    """'0', '1-2', '3-5', else '6+' (NULL and fractional gaps included)."""
    return (F.when(count == 0, F.lit(DELINQUENCY_BUCKETS[0]))
            .when((count >= 1) & (count <= 2), F.lit(DELINQUENCY_BUCKETS[1]))
            .when((count >= 3) & (count <= 5), F.lit(DELINQUENCY_BUCKETS[2]))
            .otherwise(F.lit(DELINQUENCY_BUCKETS[3])))


def business_order(col: Column, labels: Sequence[str]) -> Column:
    """Sort key: position in ``labels``; anything else (and NULL) sorts last."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), col)
    return F.coalesce(F.nullif(pos, F.lit(0)), F.lit(len(labels) + 1))
