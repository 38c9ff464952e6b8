"""Exact classifier metrics from distinct-score counts.

Rows are first reduced to one row per (model, distinct score) holding the
positive and negative counts.  Running totals in descending score order
(bucketed, see ``ranking.running_totals``) then give true and false
positives at every threshold, from which ROC-AUC (ties count one half),
step-wise average precision and the precision-recall curve follow as
plain aggregations.  No rows are collected and no window spans the data.
The same totals tell how many defaults lie above the score at which the top
tenth ends; only rows tied at that score are looked at again, by id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import quantiles, running_totals


def score_counts(rows: DataFrame, score_col: str = "default_proba", label_col: str = "serious_dlq_2yrs",
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per (group, distinct score): positives ``pos`` and negatives ``neg``."""
    valid = rows.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
    return valid.groupBy(*group_cols, F.col(score_col).alias("score")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"),
        F.count_if(F.col(label_col) != 1).alias("neg"))


def threshold_table(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per distinct score: TP and FP at ``score >= t``, and the totals P and N."""
    rt = running_totals(counts, "score", ["pos", "neg"], group_cols, descending=True)
    return rt.select(*group_cols, "score", "pos", "neg",
                     F.col("pos_cum").alias("tp"), F.col("neg_cum").alias("fp"),
                     F.col("pos_total").alias("P"), F.col("neg_total").alias("N"))


def _metric_aggs():
    P, N = F.first("P"), F.first("N")
    auc_num = F.sum(F.col("pos") * (F.col("N") - F.col("fp") + F.col("neg") / 2.0))
    ap_num = F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp"))))
    return [P.alias("positives"), N.alias("negatives"),
            auc_num.alias("_auc_num"), ap_num.alias("_ap_num"),
            F.count(F.lit(1)).alias("_points")]


def _finish(agg: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    P, N = F.col("positives"), F.col("negatives")
    auc = F.when((P > 0) & (N > 0), F.col("_auc_num") / (P.cast("double") * N.cast("double")))
    ap = F.when(P > 0, F.col("_ap_num") / P.cast("double"))
    return agg.select(*group_cols, auc.alias("roc_auc"), ap.alias("average_precision"),
                      F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
                      (F.col("_points") + 1).cast("long").alias("pr_curve_points"))


def ranking_metrics(rows: DataFrame, score_col: str = "default_proba",
                    label_col: str = "serious_dlq_2yrs", group_cols: Sequence[str] = ()) -> DataFrame:
    """ROC-AUC, average precision, P, N and curve size per group."""
    t = threshold_table(score_counts(rows, score_col, label_col, group_cols), group_cols)
    return _finish(t.groupBy(*group_cols).agg(*_metric_aggs()), group_cols)


def roc_auc(rows: DataFrame, score_col: str = "default_proba", label_col: str = "serious_dlq_2yrs") -> DataFrame:
    m = ranking_metrics(rows, score_col, label_col)
    return m.select("roc_auc", "positives", "negatives")


def average_precision(rows: DataFrame, score_col: str = "default_proba",
                      label_col: str = "serious_dlq_2yrs") -> DataFrame:
    return ranking_metrics(rows, score_col, label_col).select("average_precision")


def precision_recall_curve(rows: DataFrame, score_col: str = "default_proba",
                           label_col: str = "serious_dlq_2yrs", group_cols: Sequence[str] = ()) -> DataFrame:
    """One point per distinct score, plus the end point (precision 1, recall 0)."""
    t = threshold_table(score_counts(rows, score_col, label_col, group_cols), group_cols)
    pts = t.select(*group_cols, F.col("score").alias("threshold"),
                   (F.col("tp") / (F.col("tp") + F.col("fp"))).cast("double").alias("precision"),
                   F.when(F.col("P") > 0, F.col("tp") / F.col("P")).cast("double").alias("recall"))
    end = (t.select(*group_cols).distinct() if group_cols else rows.sparkSession.range(1).select())
    end = end.select(*group_cols, F.lit(None).cast("double").alias("threshold"),
                     F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(end).orderBy(*group_cols, F.col("threshold").desc_nulls_last())


def _top_share(fraction: float):
    """Of the rows of ``threshold_table``: the top rows' number ``k`` and the score at which they end."""
    k = F.greatest(F.lit(1), F.ceil(F.lit(fraction) * (F.col("P") + F.col("N"))))
    before = F.col("tp") + F.col("fp") - F.col("pos") - F.col("neg")
    ends = (before < k) & (k <= F.col("tp") + F.col("fp"))
    return F.max(F.when(ends, F.struct("score", k.alias("k"), (k - before).alias("room"), "pos", "neg",
                                       (F.col("tp") - F.col("pos")).alias("hits_above")))).alias("_top")


def _hits_in_tie(tied: DataFrame, label_col: str, top) -> int:
    """Positives among the first ``room`` rows by id of those tied at the last score."""
    room, n = top["room"], top["pos"] + top["neg"]
    if room == n or not top["pos"] or not top["neg"]:
        return min(room, top["pos"])
    last = int(quantiles(tied, "id", [(room - 0.5) / (n - 1)]).first()["lower"])
    hit = F.col(label_col) == 1
    found = tied.agg(F.count_if(hit & (F.col("id") < last)).alias("hits"), F.count_if(F.col("id") < last).alias("before"),
                     F.count_if(~hit & (F.col("id") == last)).alias("misses_at")).first()
    # of rows that share an id, those without a default come first
    return found["hits"] + max(0, room - found["before"] - found["misses_at"])


def _record(rows: DataFrame, score_col: str, label_col: str, fraction: float) -> dict:
    """All metrics of one scored model; the top rows go by score descending, then ``id`` ascending."""
    t = threshold_table(score_counts(rows, score_col, label_col))
    found = _finish(t.agg(*_metric_aggs(), _top_share(fraction)), ["_top"]).first().asDict()
    top = found["_top"]
    k, hits = 1, 0
    if top is not None:
        first_id = F.coalesce("id", F.lit(-2**53))  # rows without an id come first
        tied = rows.where((F.col(score_col) == top["score"]) & F.col(label_col).isNotNull()).withColumn("id", first_id)
        k, hits = top["k"], top["hits_above"] + _hits_in_tie(tied, label_col, top)
    return found | {"top_decile_n": k, "hits": hits, "precision_at_top_decile": hits / k,
                    "recall_at_top_decile": hits / max(found["positives"], 1)}


def _one_row(rows: DataFrame, record: dict, schema: str) -> DataFrame:
    return rows.sparkSession.createDataFrame([tuple(record[c.split()[0]] for c in schema.split(", "))], schema)


def top_decile_metrics(rows: DataFrame, score_col: str = "default_proba", label_col: str = "serious_dlq_2yrs",
                       fraction: float = 0.1) -> DataFrame:
    """Hits, precision and recall among the top ``max(1, ceil(fraction * n))`` rows."""
    return _one_row(rows, _record(rows, score_col, label_col, fraction),
                    "top_decile_n long, hits long, precision_at_top_decile double, recall_at_top_decile double")


def evaluate_classifier(rows: DataFrame, model: str, score_col: str = "default_proba",
                        label_col: str = "serious_dlq_2yrs", fraction: float = 0.1) -> DataFrame:
    """The metric record of one scored model on labeled rows."""
    record = _record(rows, score_col, label_col, fraction)
    return _one_row(rows, record | {"model": model, "pr_auc": record["average_precision"]},
                    "model string, roc_auc double, pr_auc double, precision_at_top_decile double, "
                    "recall_at_top_decile double, top_decile_n long, pr_curve_points long")
