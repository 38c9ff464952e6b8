"""Model queries: split, preprocessing, logistic and boosted models, scoring.

The boosted model is trained once per data folder and settings and stored
as a committed version in the shared folder; later queries over the same
inputs load it instead of refitting, the way a model registry is used.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import explanations, intervals, models, tiers
from ..operators.features import feature_columns, labeled, model_features
from ..schemas import MODEL_FEATURES
from ..session import ensure_checkpoint_dir, workspace
from ..sources import stages
from .tables import borrowers, extract_paths, input_signature

# Identifies how the stored model was produced (split, imputation, features);
# a change here makes stored fits from an older layout invisible.
MODEL_LAYOUT = "split-xxhash64-seed42/median-imputer/14-features/v4"


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 features, key and label for every borrower of both sources."""
    return model_features(borrowers(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled feature rows with their seeded stratified ``split`` side."""
    return models.stratified_split(labeled(feature_rows(spark, data_dir)))


def stratified_split(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The split rows; the size and positive rate of each side are written as a report table."""
    rows = split_rows(spark, data_dir).select("source_flag", "id", "serious_dlq_2yrs", "split")
    report = f"{folder or workspace(spark, 'split', data_dir)}/split_summary"
    stages.write_table(models.split_summary(rows).coalesce(1), report)
    return rows


def impute_train_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of every borrower with NULLs filled by labeled-row medians."""
    rows = feature_rows(spark, data_dir)
    imputer = models.fit_median_imputer(labeled(rows))
    return imputer.transform(rows).select("source_flag", "id", *MODEL_FEATURES)


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feature_rows(spark, data_dir)
    imputed = models.fit_median_imputer(labeled(rows)).transform(rows)
    return models.fit_standardizer(labeled(imputed)).transform(imputed)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed features centred and scaled by labeled-row mean and population deviation."""
    return _standardized(spark, data_dir).select("source_flag", "id", *MODEL_FEATURES)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced logistic class weights and the boosting positive-class weight."""
    return models.class_weights(labeled(feature_rows(spark, data_dir)))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the weighted L2 logistic model on all labeled rows."""
    model = models.train_logistic(labeled(_standardized(spark, data_dir)))
    return spark.createDataFrame(models.logistic_coefficients(model), "feature string, coefficient double")


class BoostedModel:
    """A fitted boosted model, the medians it imputes with, and the folder it is stored in."""

    def __init__(self, model: GBTClassificationModel, imputer: models.MedianImputer, path: str):
        self.model = model
        self.imputer = imputer
        self.path = path

    def score(self, rows: DataFrame) -> DataFrame:
        return models.predict_default_proba(self.model, self.imputer.transform(rows))


def boosted_model(spark: SparkSession, data_dir: str,
                  params: models.BoostingParams = models.BoostingParams()) -> BoostedModel:
    """Train on the training side of the split, or load the stored fit for these inputs."""
    table = workspace(spark, "boosted-model", data_dir, repr(params), MODEL_LAYOUT,
                      repr(input_signature(spark, *extract_paths(data_dir))))
    path = stages.latest_version(spark, table)
    if path is not None:
        model = GBTClassificationModel.load(f"{path}/model")
        medians = json.loads(spark.read.text(f"{path}/imputer").first()[0])
        return BoostedModel(model, models.MedianImputer(medians), path)
    train = split_rows(spark, data_dir).where(F.col("split") == "train")
    imputer = models.fit_median_imputer(train)
    model = models.train_boosted_trees(imputer.transform(train), params)

    def _write(p: str) -> None:
        model.save(f"{p}/model")
        spark.createDataFrame([(json.dumps(dict(imputer.medians)),)], "value string") \
            .coalesce(1).write.text(f"{p}/imputer")
    return BoostedModel(model, imputer, stages.write_version(spark, table, _write))


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows with the boosted model's probability of default."""
    fitted = boosted_model(spark, data_dir)
    holdout = split_rows(spark, data_dir).where(F.col("split") == "holdout")
    return fitted.score(holdout).select("source_flag", "id", "serious_dlq_2yrs", "default_proba")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain importances of the boosted model's fourteen features, ranked."""
    rows = models.feature_importance(boosted_model(spark, data_dir).model)
    return spark.createDataFrame(rows, "feature string, importance double, rank int").orderBy("rank")


def feature_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each watched feature in the boosted model and whether it is in the top ten."""
    imp = models.feature_importance(boosted_model(spark, data_dir).model)
    return spark.createDataFrame(models.watchlist(imp), "feature string, rank int, in_top_10 boolean")


def store_scored_population(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Score every borrower of both sources (no refit) and store them, tiered, as ``scored_borrowers``; returns its path.

    The scores are stored first, since finding the tiers' cut points reads them several times.
    """
    fitted = boosted_model(spark, data_dir)
    scored = models.score_borrowers(fitted.model, fitted.imputer, borrowers(spark, data_dir))
    stored = spark.read.parquet(stages.write_table(scored, f"{folder}/untiered_scores"))
    return stages.write_table(tiers.assign_risk_tiers(stored), f"{folder}/scored_borrowers", partition_by=("source_flag",))


def score_population(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write ``scored_borrowers`` (borrowers plus score and tier) and return its key, score and tier."""
    path = store_scored_population(spark, data_dir, folder or workspace(spark, "scored-borrowers", data_dir, MODEL_LAYOUT))
    return spark.read.parquet(path).select("source_flag", "id", "default_proba", "risk_tier")


def holdout_scores(spark: SparkSession, data_dir: str, split: DataFrame) -> DataFrame:
    """Holdout rows of ``split`` scored by both models: ``model`` is 'logistic' or 'boosted'.

    They are checkpointed, since metrics read them several times.
    """
    ensure_checkpoint_dir(spark)
    train, holdout = split.where(F.col("split") == "train"), split.where(F.col("split") == "holdout")
    boosted = boosted_model(spark, data_dir)
    imputer = boosted.imputer  # the medians of the same training rows
    scaler = models.fit_standardizer(imputer.transform(train))
    logistic = models.train_logistic(scaler.transform(imputer.transform(train)))
    scored = {"logistic": models.predict_default_proba(logistic, scaler.transform(imputer.transform(holdout))),
              "boosted": boosted.score(holdout)}
    logistic_rows, boosted_rows = [rows.select("source_flag", "id", "serious_dlq_2yrs", "default_proba", F.lit(name).alias("model"))
                                   for name, rows in scored.items()]
    return logistic_rows.unionByName(boosted_rows).checkpoint()


def model_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of both models and their difference, with 95% bootstrap intervals."""
    measured = intervals.resampled_metrics(holdout_scores(spark, data_dir, split_rows(spark, data_dir)))
    return intervals.compare_models(measured, "logistic", "boosted")


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raises or lowers every borrower's boosted score, in log odds, and the main reason."""
    fitted = boosted_model(spark, data_dir)
    explainer = explanations.read_explainer(fitted.model, spark.read.parquet(f"{fitted.path}/model/data"))
    filled = F.array(*[F.coalesce(c, F.lit(fitted.imputer.medians.get(f)).cast("double")) for f, c in feature_columns().items()])
    scored = models.score_borrowers(fitted.model, fitted.imputer, borrowers(spark, data_dir))
    return scored.select("source_flag", "id", "default_proba", F.lit(explainer.base_value).alias("base_value"),
                         explanations.contributions(explainer, filled).alias("contributions")).withColumn(
        "main_reason", explanations.main_reason(F.col("contributions"), MODEL_FEATURES))
