"""Whom to contact, and how, when calls and money are limited.

What a contact is worth depends on the borrower only through one number: the
expected loss (score times balance).  Borrowers are counted in narrow ranges
of it, a table of bounded size.  On that table a price is found for each limit
such that taking the best option at those prices just uses the limits up.
Whole ranges then follow one option; of the few ranges that must be split, the
borrowers with the greatest expected loss get the stronger option.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .economics import BALANCE_MONTHS, PLAUSIBLE_DEBT_RATIO, Policy
from .ranking import global_row_number

RANGES_PER_E = 256  # ranges are 0.4% wide
LEAST, MOST = 1e-3, 1e12  # expected losses beyond these share a range, so there are under 9,000 in each tier
ATTEMPTS_PER_HIGH = 4
COST_PER_HIGH = 45
UNIT = 10**6  # costs are counted in whole millionths, so limits hold exactly
PRICE_STEPS = 48
MIXED_GROUPS = 64  # the largest groups, where equal borrowers may need a mix of options; in others one or two do


@dataclass(frozen=True)
class Groups:
    """Borrowers of like expected loss: how many, their mean loss, and whether each needs a contact."""

    size: np.ndarray
    loss: np.ndarray
    needed: np.ndarray


def _least(f: Callable[[float], float], high: float) -> float:
    """Where in 0 to ``high`` the convex function ``f`` is least, by golden sections."""
    ratio, low = (5 ** 0.5 - 1) / 2, 0.0
    a, b = high - ratio * (high - low), low + ratio * (high - low)
    fa, fb = f(a), f(b)
    for _ in range(PRICE_STEPS):
        if fa <= fb:
            high, b, fb = b, a, fa
            a = high - ratio * (high - low)
            fa = f(a)
        else:
            low, a, fa = a, b, fb
            b = low + ratio * (high - low)
            fb = f(b)
    return (low + high) / 2


def allocate(groups: Groups, gain: np.ndarray, use: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many of each group get each option, ``[group, option]``; the last option is no contact.

    ``gain[group, option]`` is the benefit for one borrower and ``use[option]``
    what it takes of each of the two limits, in whole numbers.  The limits
    always hold; a ``ValueError`` tells that needed contacts don't fit.
    """
    allowed = np.where(groups.needed[:, None] & (np.arange(gain.shape[1]) == gain.shape[1] - 1), -np.inf, gain)

    def bound(prices: np.ndarray) -> float:  # no plan within the limits is worth more than this
        return float(prices @ limits + groups.size @ (allowed - use @ prices).max(axis=1))

    most = max(1.0, 2 * float(np.abs(gain).max(initial=0.0)))
    high = [most / min((u for u in column if u > 0), default=1) for column in use.T]

    def second(first: float) -> float:
        return _least(lambda price: bound(np.array([first, price])), high[1])

    first = _least(lambda price: bound(np.array([price, second(price)])), high[0])
    prices = np.array([first, second(first)])
    counts = np.zeros(gain.shape, np.int64)
    counts[np.arange(len(gain)), (allowed - use @ prices).argmax(axis=1)] = groups.size

    counts = _fitted_to_limits(counts, allowed, use, limits, prices)
    for group in np.argsort(-groups.size, kind="stable")[:MIXED_GROUPS]:
        room = limits - counts.sum(axis=0) @ use + counts[group] @ use
        counts[group] = _best_mix(counts[group], allowed[group], use, room)
    return _fitted_to_limits(counts, allowed, use, limits, prices)


def _best_mix(counts: np.ndarray, gain: np.ndarray, use: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The best way to spread one group of equal borrowers over the options within ``room``.

    The best mix uses at most one option more than there are limits that it
    uses up, so these are tried.  ``counts``, which fits, is the least returned.
    """
    size, best = counts.sum(), counts
    usable = np.flatnonzero(np.isfinite(gain))
    worth = np.where(np.isfinite(gain), gain, 0)
    for n_full in range(len(room) + 1):
        for full in combinations(range(len(room)), n_full):
            for mixed in combinations(usable, n_full + 1):
                rows = np.vstack([np.ones(n_full + 1), *[use[list(mixed), limit] for limit in full]])
                if np.linalg.matrix_rank(rows) <= n_full:
                    continue
                share = np.linalg.solve(rows, np.array([size, *room[list(full)]], float))
                if (share < -1e-6).any():
                    continue
                for rest in usable:  # takes those left over by rounding down
                    tried = np.zeros_like(counts)
                    tried[list(mixed)] = np.floor(share + 1e-6)
                    tried[rest] += size - tried.sum()
                    if (tried >= 0).all() and (tried @ use <= room).all() and tried @ worth > best @ worth:
                        best = tried
    return best


def _fitted_to_limits(counts: np.ndarray, gain: np.ndarray, use: np.ndarray, limits: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """Move borrowers between options until the limits hold and no single move within them gains anything.

    Moves that lose least at the given prices go first, each with as many borrowers as it takes.
    """
    step = use[None, :, :] - use[:, None, :]  # what a move from one option to another takes, [from, to, limit]
    while True:
        room = limits - counts.sum(axis=0) @ use
        over = room < 0
        fits = ((step <= 0) | (step <= room)).all(axis=2)
        with np.errstate(invalid="ignore"):
            better = gain[:, None, :] - gain[:, :, None]  # [group, from, to]
            loss = step @ prices - better
            if over.any():
                limit = int(over.argmax())
                possible = fits & (step[:, :, limit] < 0)
                loss = loss / np.maximum(-step[:, :, limit], 1)
            else:
                possible = fits & (better > 1e-9)
        loss = np.where(possible & (counts[:, :, None] > 0) & np.isfinite(loss), loss, np.inf)
        if not np.isfinite(loss).any():
            if over.any():
                raise ValueError("the contacts that every high-risk borrower needs exceed the limits")
            return counts
        group, old, new = np.unravel_index(loss.argmin(), loss.shape)
        moved = int(counts[group, old])
        if over.any():
            moved = min(moved, -(int(room[limit]) // -int(step[old, new, limit])))
        moved = min([moved, *[int(left // used) for left, used in zip(room, step[old, new]) if used > 0]])
        counts[group, old] -= moved
        counts[group, new] += moved


def plan_outreach(tiered: DataFrame, balance: float | None, policies: Sequence[Policy]) -> DataFrame:
    """One row per contacted borrower of the plan with the greatest expected benefit.

    Every High borrower gets one contact, a Medium one at most one.  Attempts
    and costs stay within ``ATTEMPTS_PER_HIGH`` and ``COST_PER_HIGH`` times the
    number of High borrowers.  A borrower's own debt payments give the balance
    at risk where they are plausible, else ``balance``; without either the
    expected benefit is null.
    """
    spark = tiered.sparkSession
    own = F.col("debt_ratio") * F.col("monthly_income") * F.lit(float(BALANCE_MONTHS))
    at_risk = F.coalesce(F.when(F.col("debt_ratio") < PLAUSIBLE_DEBT_RATIO, own), F.lit(balance).cast("double"))
    loss = F.coalesce("loss", F.lit(0.0))
    ensure_checkpoint_dir(spark)
    people = tiered.where(F.col("risk_tier").isin("High", "Medium")).select(
        "source_flag", "id", "risk_tier", (F.col("default_proba") * at_risk).alias("loss")).withColumn(
        "range", F.floor(F.log(F.greatest(F.lit(LEAST), F.least(F.lit(MOST), loss))) * RANGES_PER_E).cast("int")).checkpoint()
    found = people.groupBy("risk_tier", "range").agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("loss")).orderBy(
        "risk_tier", "range").collect()

    groups = Groups(np.array([r["n"] for r in found], np.int64), np.array([r["loss"] for r in found], float),
                    np.array([r["risk_tier"] == "High" for r in found], bool))
    options = sorted(policies, key=lambda p: -p.success_rate * p.loss_given_default)
    cost = np.array([p.attempts * p.cost_per_attempt for p in options])
    saved = np.array([p.success_rate * p.loss_given_default for p in options])
    gain = np.column_stack([groups.loss[:, None] * saved - cost, np.zeros(len(found))])
    use = np.array([*[(p.attempts, round(c * UNIT)) for p, c in zip(options, cost)], (0, 0)], np.int64)
    n_high = int(groups.size[groups.needed].sum())
    counts = allocate(groups, gain, use, np.array([ATTEMPTS_PER_HIGH * n_high, COST_PER_HIGH * UNIT * n_high], np.int64))

    plan, before = [], 0  # places are counted over the split ranges only
    for row, taken in zip(found, counts):
        split = bool(np.count_nonzero(taken) > 1)
        place = before
        for option, n in enumerate(taken.tolist()):
            if n and option < len(options):
                p = options[option]
                plan.append((row["risk_tier"], row["range"], split, place + 1 if split else 0, place + n if split else 0, p.name, p.attempts,
                             float(cost[option]), float(saved[option])))
            place += n
        before = place if split else before
    steps = F.broadcast(spark.createDataFrame(
        plan, "risk_tier string, range int, split boolean, first long, last long, scenario_name string, attempts int, cost double, saved double"))
    keys = ["risk_tier", "range"]
    shared = F.broadcast(spark.createDataFrame(
        sorted({(r[0], r[1]) for r in plan if r[2]}), "risk_tier string, range int"))
    order = [F.col("risk_tier").asc(), F.col("range").asc(), F.col("loss").desc_nulls_last(), F.col("source_flag").asc(), F.col("id").asc()]
    placed = people.join(shared, keys, "left_anti").withColumn("place", F.lit(0).cast("long")).unionByName(
        global_row_number(people.join(shared, keys, "left_semi"), order, "place"))
    return placed.join(steps, keys).where("place between first and last").select(
        "source_flag", "id", "risk_tier", "scenario_name", "attempts", "cost", (F.col("loss") * F.col("saved") - F.col("cost")).alias("expected_benefit"))
