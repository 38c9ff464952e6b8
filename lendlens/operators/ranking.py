"""Exact order statistics and global ranks without single-task windows.

Spark's ``percentile`` is exact but keeps every distinct value of a group
in one buffer, and a window without ``partitionBy`` sorts the whole table
in one task.  The operators here stay exact while spreading the work:

* ``running_totals`` adds cumulative sums in value order.  Rows (already
  one per distinct value) are cut into value-range buckets whose edges come
  from an approximate percentile sketch, bucket totals are prefix-summed on
  a table of at most ``buckets`` rows per group, and each bucket is then
  windowed on its own.  A value shared by a third of all rows is still a
  single row here, so hot values cannot skew the work.
* ``quantiles`` finds the two order statistics around ``q * (n - 1)`` by
  ranking only the values inside a narrow bracket taken from a sketch, and
  interpolates linearly between them.
* ``column_quantiles`` does the same for many columns at once without making
  rows of the columns: only values strictly inside a bracket are taken out.
* ``global_row_number`` numbers rows in a total order: a range exchange with
  a fixed partition count, a sort within each partition, a checkpoint,
  per-partition sizes, and a broadcast of the per-partition offsets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

LEAST_BUCKETS = 64
SKETCH_ACCURACY = 10000
EDGE_ACCURACY = 2000
KLL_SIZE = 32768  # ranks are wrong by less than 0.0001 of the rows in 99% of all sketches
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps the left key columns."""
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_rk_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_rk_{k}" for k in keys])


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str],
                   group_cols: Sequence[str] = (), descending: bool = False,
                   buckets: int | None = None) -> DataFrame:
    """Add ``<c>_cum`` (inclusive running sum in order) and ``<c>_total`` per group.

    ``df`` must hold one row per (group, ``order_col``) value and
    ``order_col`` must be numeric and not NULL.  By default there are as many
    buckets as shuffle partitions, and at least ``LEAST_BUCKETS``.
    """
    g = list(group_cols)
    buckets = buckets or max(LEAST_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = F.col(order_col)
    key = (-order if descending else order).cast("double")
    base = df.withColumn("_key", key)
    fracs = [i / buckets for i in range(1, buckets)]
    edges = base.groupBy(*g).agg(F.percentile_approx("_key", fracs, EDGE_ACCURACY).alias("_edges"))
    if g:
        # stored, since two evaluations of the sketch may give different edges and the rows are bucketed twice
        ensure_checkpoint_dir(df.sparkSession)
        base = join_on_keys(base, edges.checkpoint(), g)
    else:
        base = base.withColumn("_edges", edges.select("_edges").scalar())
    base = (base.withColumn("_bucket", F.size(F.filter("_edges", lambda e: e < F.col("_key"))))
            .drop("_edges", "_key"))

    per_bucket = base.groupBy(*g, "_bucket").agg(*[F.sum(c).alias(f"{c}_b") for c in sum_cols])
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = per_bucket.select(
        *g, "_bucket",
        *[F.coalesce(F.sum(f"{c}_b").over(before), F.lit(0)).alias(f"{c}_off") for c in sum_cols],
        *[F.sum(f"{c}_b").over(whole).alias(f"{c}_total") for c in sum_cols],
    )
    joined = join_on_keys(base, offsets, g + ["_bucket"], how="inner")
    sort = order.desc() if descending else order.asc()
    upto = (Window.partitionBy(*g, "_bucket").orderBy(sort)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for c in sum_cols:
        joined = joined.withColumn(f"{c}_cum", F.col(f"{c}_off") + F.sum(c).over(upto))
    return joined.drop("_bucket", *[f"{c}_off" for c in sum_cols])


def value_counts(df: DataFrame, value_col: str, group_cols: Sequence[str] = (),
                 count_col: str = "n") -> DataFrame:
    """One row per (group, non-NULL value) with its row count."""
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias(count_col)))


def quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
              group_cols: Sequence[str] = (), accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact quantiles of the non-NULL values of ``value_col`` per group.

    Returns one row per group and probability: ``q``, ``value`` (linear
    interpolation between the order statistics at floor and ceil of
    ``q * (n - 1)``, 0-based, as numpy and DuckDB define it), ``count``, and
    the two order statistics themselves as ``lower`` and ``upper``.

    Two passes over the rows, both partially aggregated.  The first builds a
    mergeable sketch per group and takes a value bracket around each target
    rank, ``3 / accuracy`` of the rows wide on either side; a group of fewer
    than ``accuracy`` rows is bracketed whole.  The second counts the rows
    below each bracket and the rows per distinct value inside it; only those
    few values are ranked exactly.  A group whose bracket misses its target
    (which the sketch's error bound rules out) fails the query rather than
    returning an inexact value.
    """
    g = list(group_cols)
    probs = [float(p) for p in probs]
    margin = 3.0 / accuracy
    base = df.select(*g, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())

    sketch_qs: list[float] = []
    bounds = []
    for p in probs:
        lo_q, hi_q = p - margin, p + margin
        lo_i = hi_i = None
        if lo_q > 0:
            sketch_qs.append(lo_q)
            lo_i = len(sketch_qs)
        if hi_q < 1:
            sketch_qs.append(hi_q)
            hi_i = len(sketch_qs)
        bounds.append((p, lo_i, hi_i))
    aggs = [F.count(F.lit(1)).alias("_n")]
    if sketch_qs:
        aggs.append(F.percentile_approx("_v", sketch_qs, accuracy).alias("_sk"))
    sketch = base.groupBy(*g).agg(*aggs)
    null = F.lit(None).cast("double")
    # Below ``accuracy`` rows a group is ranked whole (at most that many rows);
    # above it the margin exceeds the sketch's rank error by at least two ranks.
    large = F.col("_n") >= F.lit(accuracy)
    brackets = F.array(*[
        F.struct(F.lit(p).alias("q"),
                 (F.when(large, F.element_at("_sk", lo_i)) if lo_i else null).alias("_lo"),
                 (F.when(large, F.element_at("_sk", hi_i)) if hi_i else null).alias("_hi"))
        for p, lo_i, hi_i in bounds])
    sketch = sketch.select(*g, "_n", brackets.alias("_br"))
    if g:
        # one row per group: grouped quantiles here are over bounded domains
        # (statistics, columns, classes, bands, sources), so the table is small
        joined = join_on_keys(base, F.broadcast(sketch), g, how="inner")
    else:
        sk = sketch.select(F.struct("_n", "_br").alias("s")).scalar()
        joined = base.withColumn("_s", sk).select("_v", F.col("_s._n").alias("_n"), F.col("_s._br").alias("_br"))
    exploded = joined.select(*g, "_v", "_n", F.inline("_br"))
    rel = exploded.where(F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi")))
    key = F.when(F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo")), F.col("_v"))
    counts = rel.groupBy(*g, "q", key.alias("_k")).agg(F.count(F.lit(1)).alias("_c"), F.max("_n").alias("_n"))
    w = (Window.partitionBy(*g, "q").orderBy(F.col("_k").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = counts.withColumn("_incl", F.sum("_c").over(w)).withColumn("_excl", F.col("_incl") - F.col("_c"))
    pos = F.col("q") * (F.col("_n") - 1)
    lo, hi = F.floor(pos), F.ceil(pos)
    inside = F.col("_k").isNotNull()
    covers_lo = inside & (F.col("_excl") <= lo) & (lo < F.col("_incl"))
    covers_hi = inside & (F.col("_excl") <= hi) & (hi < F.col("_incl"))
    picked = (cum.groupBy(*g, "q")
              .agg(F.max(F.when(covers_lo, F.col("_k"))).alias("_a"),
                   F.max(F.when(covers_hi, F.col("_k"))).alias("_b"),
                   F.max("_n").alias("count")))
    p = F.col("q") * (F.col("count") - 1)
    frac = p - F.floor(p)
    value = F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(
        F.col("_a") + frac * (F.col("_b") - F.col("_a")))
    checked = F.when(F.col("_a").isNull() | F.col("_b").isNull(),
                     F.raise_error(F.lit("exact quantile: sketch bracket missed its target")).cast("double")
                     ).otherwise(value)
    return picked.select(*g, "q", checked.alias("value"), "count",
                         F.col("_a").alias("lower"), F.col("_b").alias("upper"))


def _bracket_sketch(value: Column, probs: Sequence[float], margin: float) -> Column:
    """Values a little below and above each quantile; NULL if there are no values but NaN, which the sketch leaves out."""
    edges = F.array(*[F.lit(min(max(q + d, 0.0), 1.0)) for q in probs for d in (-margin, margin)])
    return F.when(F.min(value) < F.lit(math.nan), F.kll_sketch_get_quantile_double(
        F.kll_sketch_agg_double(value, F.lit(KLL_SIZE)), edges))


def column_quantiles(df: DataFrame, columns: Mapping[str, Column], probs: Sequence[float] | Mapping[str, Sequence[float]],
                     also: Sequence[Column] = (), accuracy: int = SKETCH_ACCURACY) -> tuple[dict, Row]:
    """Exact quantiles of the non-NULL values of several columns, as ``{(name, q): value}``, and a row of ``also``.

    ``probs`` are the same for all columns, or given for each by its name.
    Values are interpolated as in ``quantiles``; a column without values has no
    entries.  ``also`` are aggregates to compute in the first pass.  That pass
    brackets every quantile with a sketch, the second counts the rows below and
    at the ends of each bracket, and the third ranks the values strictly
    between the ends: about ``6 / accuracy`` of the rows, or all of a column of
    fewer than ``accuracy`` values.  A value held by many rows is an end of its
    bracket, so it is counted and never taken out.  The sketch is fast but
    random: should a bracket miss its target, ``quantiles`` finds that column's.
    """
    asked = {name: [float(q) for q in (probs[name] if isinstance(probs, Mapping) else probs)] for name in columns}
    margin = 3.0 / accuracy
    df = df.withColumns({f"_value{i}": c.cast("double") for i, c in enumerate(columns.values())})
    values = {name: F.col(f"_value{i}") for i, name in enumerate(columns)}
    first = [part for i, (name, v) in enumerate(values.items()) for part in (
        F.count(v).alias(f"_n{i}"), F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}"),
        _bracket_sketch(v, asked[name], margin).alias(f"_sk{i}"))]
    stats = df.agg(*first, *also).first()
    found: dict[tuple[str, float], float] = {}
    wanted: dict[tuple[str, float, float], set[float]] = {}  # probabilities by column and bracket
    for i, name in enumerate(columns):
        n, sketch = stats[f"_n{i}"], stats[f"_sk{i}"]
        for j, q in enumerate(asked[name]):
            if n:
                lo = stats[f"_min{i}"] if n < accuracy or q <= margin or not sketch else sketch[2 * j]
                hi = stats[f"_max{i}"] if n < accuracy or q >= 1 - margin or not sketch else sketch[2 * j + 1]
                if stats[f"_min{i}"] == stats[f"_max{i}"]:
                    found[name, q] = lo
                else:
                    wanted.setdefault((name, lo, hi), set()).add(q)
    if not wanted:
        return found, stats

    spans = list(wanted)
    counts = df.agg(*[F.count_if(condition).alias(f"{part}{k}") for k, (name, lo, hi) in enumerate(spans) for part, condition in (
        ("below", values[name] < lo), ("upto_lo", values[name] <= lo), ("upto_hi", values[name] <= hi))]).first()
    size = {name: stats[f"_n{i}"] for i, name in enumerate(columns)}
    positions = [{q: q * (size[span[0]] - 1) for q in wanted[span]} for span in spans]
    ranks = [sorted({r for p in at.values() for r in (math.floor(p), math.ceil(p))}) for at in positions]
    inside = F.array(*[F.when((values[name] > lo) & (values[name] < hi), F.struct(F.lit(k).alias("k"), values[name].alias("v")))
                       for k, (name, lo, hi) in enumerate(spans)])
    known = df.sparkSession.createDataFrame([(k, counts[f"upto_lo{k}"], r) for k, r in enumerate(ranks)],
                                            "k int, start long, ranks array<long>")
    upto = Window.partitionBy("k").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (df.select(F.inline(F.array_compact(inside))).groupBy("k", "v").agg(F.count(F.lit(1)).alias("c"))
              .withColumn("end", F.sum("c").over(upto)).join(F.broadcast(known), "k")
              .select("k", "v", F.explode("ranks").alias("rank"), (F.col("start") + F.col("end")).alias("end"), "c"))
    hits = ranked.where((F.col("rank") >= F.col("end") - F.col("c")) & (F.col("rank") < F.col("end")))
    between = {(r["k"], r["rank"]): r["v"] for r in hits.collect()}

    def value_at(k: int, rank: int) -> float:
        return spans[k][1] if rank < counts[f"upto_lo{k}"] else between.get((k, rank), spans[k][2])

    for k, at in enumerate(positions):
        name = spans[k][0]
        if not counts[f"below{k}"] <= ranks[k][0] <= ranks[k][-1] < counts[f"upto_hi{k}"]:
            found |= {(name, r["q"]): r["value"] for r in quantiles(df.select(values[name].alias("v")), "v", list(at)).collect()}
            continue
        for q, p in at.items():
            low, high = value_at(k, math.floor(p)), value_at(k, math.ceil(p))
            found[name, q] = low + (p - math.floor(p)) * (high - low)
    return found, stats


def mode_from_counts(counts: DataFrame, value_col: str, group_cols: Sequence[str] = (),
                     count_col: str = "n") -> DataFrame:
    """Most frequent value per group; the smallest value wins a tie."""
    best = F.min(F.struct((-F.col(count_col)).alias("_neg"), F.col(value_col).alias("_v")))
    return (counts.groupBy(*group_cols).agg(best.alias("_m"))
            .select(*group_cols, F.col("_m._v").alias("mode")))


def approx_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                     group_cols: Sequence[str] = (), rank_error: float = 0.001) -> DataFrame:
    """Quantiles with bounded rank error from a mergeable sketch.

    One pass with partial aggregation; the answer is an element of the data
    whose rank is within ``rank_error * n`` of the target.
    """
    accuracy = int(round(1.0 / rank_error)) * 10
    arr = F.percentile_approx(F.col(value_col).cast("double"), [float(p) for p in probs], accuracy)
    agg = (df.where(F.col(value_col).isNotNull()).groupBy(*group_cols)
           .agg(arr.alias("_vals"), F.count(F.lit(1)).alias("count")))
    zipped = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("_vals").alias("value"))
    return (agg.select(*group_cols, "count", F.inline(zipped))
            .select(*group_cols, "q", "value", "count"))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in the total order ``order`` (which must be unique).

    A range exchange with an explicit partition count (adaptive execution
    never merges those partitions, so a partition index is a range index),
    a sort within each partition, and a per-row id whose high bits hold the
    partition index.  That frame is checkpointed to the shared checkpoint
    folder before its partition sizes are counted: range bounds come from
    sampling, and two evaluations of differently pruned plans can sample
    differently, so the sizes must be taken from the very rows that are
    numbered.  Offsets of at most ``partitions`` rows are then broadcast.
    No step sees more than one range.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(p, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    ranged = (ranged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_mid", "_part", "_local", "_offset"))


def top_k_threshold(df: DataFrame, value_col: str, k_of_n) -> DataFrame:
    """One-row table: ``n`` (non-NULL values), ``k`` and ``threshold``.

    ``threshold`` is the value at descending rank ``k`` where ``k`` is
    ``k_of_n(n)``, a Column expression of ``n``.  Rows at or above the
    threshold are the only candidates for the top ``k``.
    """
    counts = value_counts(df, value_col, (), "_n")
    rt = running_totals(counts, value_col, ["_n"], descending=True)
    n = F.col("_n_total")
    k = k_of_n(n)
    cand = rt.where((F.col("_n_cum") - F.col("_n") < k) & (k <= F.col("_n_cum")))
    return cand.select(n.alias("n"), k.cast("long").alias("k"), F.col(value_col).alias("threshold"))
