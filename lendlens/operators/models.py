"""Default models: split, preprocessing, class weights, MLlib fits, importances.

Preprocessing statistics (medians, means, deviations, class counts) are
computed by distributed aggregations and held as small fitted objects, the
way MLlib estimators do.  Models are MLlib's logistic regression and boosted
trees (see ``boosting``); each optimizer iteration or tree level is a cluster
job over the cached training rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import MODEL_FEATURES, WATCHED_FEATURES
from . import boosting
from .features import feature_columns
from .ranking import column_quantiles, global_row_number, quantiles

SPLIT_SEED = 42
HOLDOUT_FRACTION = 0.2


# -- split ------------------------------------------------------------------

def holdout_quotas(class_counts: Mapping[int, int], fraction: float = HOLDOUT_FRACTION) -> dict[int, int]:
    """Holdout rows per class: floor shares of ceil(fraction * n), rest by largest remainder."""
    n = sum(class_counts.values())
    if n == 0:
        return {}
    h = -(-int(round(fraction * 10**9)) * n // 10**9)  # ceil(fraction * n) without float error
    base = {c: (k * h) // n for c, k in class_counts.items()}
    rema = {c: (k * h) % n for c, k in class_counts.items()}
    left = h - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-rema[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(rows: DataFrame, label_col: str = "serious_dlq_2yrs", seed: int = SPLIT_SEED,
                     fraction: float = HOLDOUT_FRACTION) -> DataFrame:
    """Add ``split`` ('train' or 'holdout') with exact per-class holdout quotas.

    Within each class, rows are ordered by a seeded hash of their key and
    the first quota rows are held out: those below the hash value found at the
    quota's rank.  Only rows that share that very value (repeated keys) need
    to be numbered.
    """
    counts = {r[label_col]: int(r["n"]) for r in
              rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = holdout_quotas(counts, fraction)
    # the upper 53 bits, which a double holds exactly
    keyed = rows.withColumn("_r", F.shiftright(F.xxhash64(F.lit(seed), F.col("source_flag"), F.col("id")), 11))
    cut = {c: k for c, k in quotas.items() if 0 < k < counts[c]}
    last = {}  # per class the hash value of the last row held out
    if cut:
        ranks = {c: (k - 0.5) / (counts[c] - 1) for c, k in cut.items()}  # between the ranks k - 1 and k, so its lower value
        found = quantiles(keyed.where(F.col(label_col).isin(*cut)), "_r", sorted(set(ranks.values())), [label_col])
        last = {r[label_col]: int(r["lower"]) for r in found.collect() if r["q"] == ranks[r[label_col]]}
    whole = [c for c, k in quotas.items() if k and c not in cut]
    at_cut, below = F.lit(False), F.col(label_col).isin(*whole) if whole else F.lit(False)
    for c, value in last.items():
        at_cut = at_cut | ((F.col(label_col) == c) & (F.col("_r") == value))
        below = below | ((F.col(label_col) == c) & (F.col("_r") < value))
    side = F.when(below, F.lit("holdout"))
    taken = {r[label_col]: (r["below"], r["tied"]) for r in keyed.groupBy(label_col).agg(
        F.count_if(below).alias("below"), F.count_if(at_cut).alias("tied")).collect()} if last else {}
    if all(sum(taken[c]) == quotas[c] for c in last):
        return keyed.withColumn("split", side.when(at_cut, F.lit("holdout")).otherwise(F.lit("train"))).drop("_r")

    tied = global_row_number(keyed.where(at_cut), [F.col(label_col).asc(), F.col("source_flag").asc(), F.col("id").asc()], "_rank")
    room, before = F.lit(False), 0
    for c in sorted(last):
        room = room | ((F.col(label_col) == c) & (F.col("_rank") <= before + quotas[c] - taken[c][0]))
        before += taken[c][1]
    return (keyed.where(~at_cut).withColumn("split", side.otherwise(F.lit("train")))
            .unionByName(tied.withColumn("split", F.when(room, F.lit("holdout")).otherwise(F.lit("train"))).drop("_rank"))
            .drop("_r"))


def split_summary(split_rows: DataFrame, label_col: str = "serious_dlq_2yrs") -> DataFrame:
    """Size and positive rate of each side of a split."""
    return split_rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                           F.avg(F.col(label_col).cast("double")).alias("positive_rate"))


# -- preprocessing ------------------------------------------------------------

@dataclass(frozen=True)
class MedianImputer:
    medians: Mapping[str, float | None]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({f: F.coalesce(F.col(f), F.lit(m).cast("double")) for f, m in self.medians.items()})


def fit_median_imputer(rows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> MedianImputer:
    """Exact median of each feature's non-NULL values."""
    medians, _ = column_quantiles(rows, {f: F.col(f) for f in features}, [0.5])
    return MedianImputer({f: medians.get((f, 0.5)) for f in features})


@dataclass(frozen=True)
class Standardizer:
    means: Mapping[str, float | None]
    scales: Mapping[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({f: (F.col(f) - F.lit(self.means[f])) / F.lit(self.scales[f])
                               for f in self.means})


def fit_standardizer(rows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> Standardizer:
    """Mean and population deviation per feature; a zero deviation scales by 1."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = rows.agg(*aggs).first()
    means = {f: row[f"m_{f}"] for f in features}
    scales = {f: (row[f"s_{f}"] if row[f"s_{f}"] not in (None, 0.0) else 1.0) for f in features}
    return Standardizer(means, scales)


# -- class weights --------------------------------------------------------------

def class_weights(rows: DataFrame, label_col: str = "serious_dlq_2yrs") -> DataFrame:
    """Balanced logistic weights n / (2 n_class) and the boosting positive weight neg / max(pos, 1)."""
    counts = rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_class"))
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label_col) == 1).alias("pos"),
                      F.count_if(F.col(label_col) == 0).alias("neg"))
    t = totals.select(F.struct("n", "pos", "neg").alias("t")).scalar()
    out = counts.withColumn("_t", t)
    boosted = F.when(F.col(label_col) == 1, F.col("_t.neg") / F.greatest(F.col("_t.pos"), F.lit(1))) \
        .otherwise(F.lit(1.0))
    return out.select(label_col, F.col("n_class").cast("long"),
                      (F.col("_t.n") / (2.0 * F.col("n_class"))).alias("logistic_weight"),
                      boosted.cast("double").alias("boosted_weight")).orderBy(label_col)


def weight_column(rows: DataFrame, kind: str, label_col: str = "serious_dlq_2yrs") -> DataFrame:
    """Add ``weight`` for ``kind`` 'logistic' or 'boosted' from the rows' own class counts."""
    c = {r[label_col]: int(r["n"]) for r in rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    n, pos, neg = sum(c.values()), c.get(1, 0), c.get(0, 0)
    if kind == "logistic":
        w = {k: n / (2.0 * v) for k, v in c.items()}
    else:
        w = {0: 1.0, 1: neg / max(pos, 1)}
    m = F.create_map(*[x for k, v in w.items() for x in (F.lit(k), F.lit(float(v)))])
    return rows.withColumn("weight", m[F.col(label_col)])


# -- models ---------------------------------------------------------------------

def _assembled(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep").transform(rows)


def train_logistic(rows: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                   label_col: str = "serious_dlq_2yrs", max_iter: int = 1000, tol: float = 1e-12):
    """Weighted L2 logistic regression minimising 0.5|b|^2 + sum w_i logloss_i.

    MLlib averages the loss by the total weight W, so ``regParam = 1 / W``
    gives exactly that objective; the intercept is not penalised.
    Features are expected standardized already.
    """
    weighted = weight_column(rows, "logistic", label_col)
    total_w = weighted.agg(F.sum("weight")).first()[0]
    data = _assembled(weighted, features).select("features", F.col(label_col).cast("double").alias("label"),
                                                 "weight").cache()
    try:
        lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                maxIter=max_iter, tol=tol, regParam=1.0 / total_w, elasticNetParam=0.0,
                                standardization=False, fitIntercept=True, family="binomial")
        return lr.fit(data)
    finally:
        data.unpersist()


def logistic_coefficients(model, features: Sequence[str] = MODEL_FEATURES):
    rows = [(f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return rows


@dataclass(frozen=True)
class BoostingParams:
    """Boosting settings; ``min_child_weight`` bounds the sum of the loss's second derivatives in a node."""

    trees: int = 300
    depth: int = 4
    learning_rate: float = 0.05
    subsample: float = 0.9
    feature_fraction: float = 0.9
    min_child_weight: float = 5.0
    leaf_penalty: float = 1.0
    seed: int = SPLIT_SEED
    max_bins: int = 64


def train_boosted_trees(rows: DataFrame, params: BoostingParams = BoostingParams(),
                        features: Sequence[str] = MODEL_FEATURES, label_col: str = "serious_dlq_2yrs"):
    """Log-loss gradient boosting with positives weighted neg / max(pos, 1)."""
    return boosting.fit(weight_column(rows, "boosted", label_col), features, label_col, "weight", **asdict(params))


def predict_default_proba(model, rows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Add ``default_proba``: the model's probability of the positive class."""
    out = model.transform(_assembled(rows, features))
    return out.withColumn("default_proba", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def score_borrowers(model, imputer: MedianImputer, borrowers: DataFrame) -> DataFrame:
    """Borrowers with ``default_proba``; features are built beside the columns, which stay as they are."""
    names = {f: f"_feature_{f}" for f in MODEL_FEATURES}
    filled = {names[f]: F.coalesce(c, F.lit(imputer.medians.get(f)).cast("double"))
              for f, c in feature_columns().items()}
    scored = predict_default_proba(model, borrowers.withColumns(filled), [names[f] for f in MODEL_FEATURES])
    return scored.drop(*names.values())


def feature_importance(model, features: Sequence[str] = MODEL_FEATURES):
    """(feature, importance, rank) rows: gain importances normalised to 1, rank 1 highest."""
    imp = model.featureImportances.toArray()
    order = sorted(range(len(features)), key=lambda i: (-imp[i], i))
    ranks = {i: r + 1 for r, i in enumerate(order)}
    return [(features[i], float(imp[i]), ranks[i]) for i in range(len(features))]


def watchlist(importances, watched: Sequence[str] = WATCHED_FEATURES, top: int = 10):
    ranks = {f: r for f, _, r in importances}
    return [(f, ranks.get(f), ranks.get(f) is not None and ranks[f] <= top) for f in watched]
