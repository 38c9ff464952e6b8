"""Cleaning statistics from stored summaries of each delivery."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from lendlens.operators.cleaning import statistic_values
from lendlens.plans import scoring
from lendlens.plans.tables import raw_population
from lendlens.schemas import EXTRACT_SCHEMA


def values_of(raw):
    found = {}
    for r in statistic_values(raw, with_bands=False).collect():
        column = r["stat"].rsplit("_", 1)
        found.setdefault("median_income" if r["stat"] == "income_median" else f"{column[1]}_{column[0]}", []).append(r["v"])
    return {name: sorted(v) for name, v in found.items()}


def check(rows, values):
    assert len(rows) == 7
    for r in rows:
        known, q = values[r.statistic_name], 0.99 if r.statistic_name.startswith("cap_") else 0.5
        assert r.n_values == len(known) and r.value in known
        assert bisect_left(known, r.value) / len(known) <= q + 0.001 and bisect_right(known, r.value) / len(known) >= q - 0.001


def test_statistics_after_each_delivery(spark, sf001, scratch):
    raw = raw_population(spark, sf001)
    for _ in range(2):  # the second run delivers both extracts again
        rows = scoring.cleaning_statistics_refresh(spark, sf001, scratch).collect()
        check([r for r in rows if r.deliveries == 1], values_of(raw.where("source_flag = 'train'")))
        check([r for r in rows if r.deliveries == 2], values_of(raw))


def test_empty_deliveries_and_growing_numbers_of_them(spark, sf001, scratch):
    scoring.deliver_extract(spark.createDataFrame([], EXTRACT_SCHEMA), "empty", scratch)
    assert {(r.value, r.n_values) for r in scoring.delivered_statistics(spark, ["empty"], scratch).collect()} == {(None, 0)}
    raw, names = raw_population(spark, sf001), ["empty"]
    for part in range(6):
        names.append(f"part-{part}")
        scoring.deliver_extract(raw.where(f"id % 6 = {part}"), names[-1], scratch)
    check(scoring.delivered_statistics(spark, names, scratch).collect(), values_of(raw))
