"""The three end-to-end jobs and the reusable clean stage.

* ``etl_job``: raw extracts to the typed, key-checked ``borrowers`` table
  (partitioned by source), its load audit and the five default-rate reports.
* ``etl_csv_job``: the same from the two extracts as delivered CSV files.
* ``servicing_load_job``: borrowers, loans and payment history in three keyed
  tables that refer to each other, with orphans set aside.
* ``training_job``: borrowers to holdout metrics of a logistic and a boosted
  model, feature importances, the watchlist and ``scored_borrowers``.
* ``export_job``, ``export_dashboard_tables``: scored borrowers to the three
  dashboard tables as ordered, headered CSV files.
* ``export_stored_scores_job``: the same files from the scores that
  ``training_job`` stored.
* ``calibrated_benefit_job``: scores calibrated to observed default rates, and
  the collections benefit on them.
* ``loan_default_training_job``: a model of the lender's own outcomes, tested on
  loans that are younger than those it learned from.

But for the dashboard files, outputs are committed versions below a job folder (see
``lendlens.sources.stages``): a stopped job never leaves a partial table
current, and a rerun writes a new version instead of deleting the old one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators import calibration, cleaning, economics, features, metrics, models, reports, servicing, survival, tiers
from ..schemas import BORROWERS_COLUMNS, BORROWERS_SCHEMA, MODEL_FEATURES, REPAYMENT_COLUMNS, REPAYMENT_STATUSES
from ..session import ensure_checkpoint_dir, workspace
from ..sources import stages
from ..sources.extracts import combine_sources, read_raw_csv
from .modeling import boosted_model, feature_rows, holdout_scores, split_rows, store_scored_population
from .scoring import balance
from .scoring import tiered as scorecard_tiers
from .servicing import observed_default_durations
from .tables import borrowers, extract_paths, input_signature, loans, raw_population, repayments, scenarios


class KeyViolationError(ValueError):
    """The (source_flag, id) key of the borrower population does not hold."""


def _ordered(df: DataFrame) -> DataFrame:
    return df.select(*BORROWERS_COLUMNS)


def build_borrowers(raw: DataFrame) -> DataFrame:
    """Fit cleaning on ``raw`` and derive the 17-column borrowers table."""
    return features.engineer_features(cleaning.clean_borrowers(raw))


def _check_keys(raw: DataFrame) -> None:
    if not reports.key_violations(raw).isEmpty():
        raise KeyViolationError("borrower key (source_flag, id) is NULL or repeated; nothing written")


def load_borrowers_table(raw: DataFrame, table: str, borrowers_df: DataFrame | None = None) -> str:
    """Check the key of ``raw``, then write the borrowers table partitioned by source.

    Fails with ``KeyViolationError`` and writes nothing when any key is NULL
    or repeated.  Returns the committed version path.
    """
    _check_keys(raw)
    b = borrowers_df if borrowers_df is not None else build_borrowers(raw)
    typed = b.select(*[F.col(f.name).cast(f.dataType) for f in BORROWERS_SCHEMA.fields])
    return stages.write_table(typed, table, partition_by=("source_flag",))


def read_borrowers_version(spark: SparkSession, path: str) -> DataFrame:
    return _ordered(spark.read.schema(BORROWERS_SCHEMA).parquet(path))


def etl_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Raw extracts to the borrowers table, its audit and the five reports; returns the table."""
    return _load_and_report(spark, raw_population(spark, data_dir), folder or workspace(spark, "etl", data_dir),
                            borrowers(spark, data_dir))


def etl_csv_job(spark: SparkSession, labeled_csv: str, unlabeled_csv: str, folder: str) -> DataFrame:
    """The ETL job from delivered CSV extracts, stored typed below ``folder`` once their keys are known to hold."""
    parsed = combine_sources(read_raw_csv(spark, labeled_csv), read_raw_csv(spark, unlabeled_csv))
    _check_keys(parsed)
    raw = spark.read.parquet(stages.write_table(parsed, f"{folder}/parsed"))
    return _load_and_report(spark, raw, folder)


def _load_and_report(spark: SparkSession, raw: DataFrame, folder: str, borrowers_df: DataFrame | None = None) -> DataFrame:
    path = load_borrowers_table(raw, f"{folder}/borrowers", borrowers_df)
    b = read_borrowers_version(spark, path)
    outputs = {
        "load_audit": reports.load_audit(raw),
        "default_rate_overall": reports.default_rate_overall(b),
        "default_rate_by_utilization": reports.default_rate_by_utilization(b),
        "default_rate_by_delinquency": reports.default_rate_by_delinquency(b),
        "default_rate_by_age_decade": reports.default_rate_by_age_decade(b),
        "avg_pti_by_status": reports.avg_pti_by_status(b),
    }
    for name, df in outputs.items():
        stages.write_table(df.coalesce(1), f"{folder}/{name}")
    return b


def servicing_load_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load borrowers, loans and payment history so that each loan has its borrower and each event its loan.

    Other loans and events go to quarantine tables with their reasons.
    Returns per table the rows read, dropped as copies, loaded and quarantined.
    """
    folder = folder or workspace(spark, "servicing-load", data_dir)

    def store(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(stages.write_table(df, f"{folder}/{name}"))

    people = read_borrowers_version(spark, load_borrowers_table(
        raw_population(spark, data_dir), f"{folder}/borrowers", borrowers(spark, data_dir)))
    owner, book = ["source_flag", "borrower_id"], loans(spark, data_dir)
    owners = people.select("source_flag", F.col("id").alias("borrower_id"))
    kept = store(book.join(owners, owner, "left_semi"), "loans")
    orphans = store(book.join(owners, owner, "left_anti").withColumn("reasons", F.lit("unknown_borrower")), "quarantined_loans")

    feed = repayments(spark, data_dir)
    loaded = kept.select("loan_id", F.lit(True).alias("loaded")).union(orphans.select("loan_id", F.lit(False)))
    bad_status = ~F.coalesce(F.col("status").isin(*REPAYMENT_STATUSES), F.lit(False))
    reasons = F.concat_ws(", ", F.when(F.col("loaded").isNull(), "unknown_loan"), F.when(~F.col("loaded"), "quarantined_loan"),
                          F.when(bad_status, "bad_status"))
    ensure_checkpoint_dir(spark)
    events = servicing.distinct_events(feed).join(loaded, "loan_id", "left").select(
        *REPAYMENT_COLUMNS, reasons.alias("reasons")).checkpoint()
    history = store(events.where("reasons = ''").drop("reasons"), "payment_history").count()
    refused = store(events.where("reasons <> ''"), "quarantined_events").count()

    n_people, n_kept, n_orphans, n_feed = people.count(), kept.count(), orphans.count(), feed.count()
    return spark.createDataFrame(
        [("borrowers", n_people, 0, n_people, 0), ("loans", n_kept + n_orphans, 0, n_kept, n_orphans),
         ("payment_history", n_feed, n_feed - history - refused, history, refused)],
        "table_name string, rows_read long, copies_dropped long, rows_loaded long, rows_quarantined long")


def materialize_clean_stage(spark: SparkSession, data_dir: str, refresh: bool = False,
                            folder: str | None = None) -> DataFrame:
    """The cleaned borrowers stage: built once, reused unless ``refresh``."""
    table = f"{folder or workspace(spark, 'clean-stage', data_dir)}/borrowers"
    stage = stages.materialize_once(spark, table, lambda: borrowers(spark, data_dir),
                                    refresh=refresh, schema=BORROWERS_SCHEMA, partition_by=("source_flag",))
    return _ordered(stage)


def _training_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the training job stores its tables: one folder per state of the extracts, so new data is trained anew."""
    return workspace(spark, "training", data_dir, repr(input_signature(spark, *extract_paths(data_dir))))


def training_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fit both models on the training side; return their metrics on the same holdout."""
    folder = folder or _training_folder(spark, data_dir)
    split = split_rows(spark, data_dir)
    scored_rows, boosted = holdout_scores(spark, data_dir, split), boosted_model(spark, data_dir)
    result = (metrics.evaluate_classifier(scored_rows.where(F.col("model") == "logistic"), "logistic")
              .unionByName(metrics.evaluate_classifier(scored_rows.where(F.col("model") == "boosted"), "boosted")))

    importances = models.feature_importance(boosted.model)
    stages.write_table(spark.createDataFrame(importances, "feature string, importance double, rank int")
                       .coalesce(1), f"{folder}/feature_importance")
    stages.write_table(spark.createDataFrame(models.watchlist(importances),
                                             "feature string, rank int, in_top_10 boolean").coalesce(1),
                       f"{folder}/feature_watchlist")
    stages.write_table(models.split_summary(split).coalesce(1), f"{folder}/split_summary")
    stored = spark.read.parquet(store_scored_population(spark, data_dir, folder))
    stages.write_table(tiers.tier_distribution(stored).coalesce(1), f"{folder}/tier_distribution")
    out_path = stages.write_table(result.coalesce(1), f"{folder}/metrics")
    return spark.read.schema(result.schema).parquet(out_path)


DASHBOARD_SCHEMA = ("output_name string, line_no int, risk_tier string, revolving_utilization_bucket string, stage string, "
                    "time_months int, count double, default_rate double, survival_probability double, stage_type string, "
                    "notes string, duration_source string")


def write_dashboard(spark: SparkSession, tiered: DataFrame, policy: economics.Policy, folder: str) -> DataFrame:
    """Write the three dashboard tables of a scored, tiered population; return every written row in file order.

    The files are ``<folder>/<table>.csv``; a new run replaces them.  The
    tables have a few rows per tier, whatever the population's size.
    """
    tables = {
        "delinquency_by_tier_utilization": tiers.delinquency_by_tier_utilization(tiered),
        "collections_funnel": economics.collections_funnel(tiered, policy),
        "survival_by_tier": survival.survival_by_tier(survival.construct_duration(tiered)),
    }
    lines = {name: df.collect() for name, df in tables.items()}

    def numbered(name: str) -> DataFrame:
        schema = StructType([StructField("_line", LongType()), *tables[name].schema.fields])
        rows = spark.createDataFrame([(i, *row) for i, row in enumerate(lines[name])], schema)
        return rows.coalesce(1).sortWithinPartitions("_line").drop("_line")

    stages.replace_csv_files({name: numbered(name) for name in tables}, folder)
    columns = [field.split()[0] for field in DASHBOARD_SCHEMA.split(", ")]
    written = [{"output_name": name, "line_no": i, **row.asDict()} for name, rows in lines.items() for i, row in enumerate(rows, 1)]
    return spark.createDataFrame(
        [tuple(float(row[c]) if c == "count" and c in row else row.get(c) for c in columns) for row in written], DASHBOARD_SCHEMA)


def export_dashboard_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Dashboard files of the population scored with the fixed scorecard; returns every written row."""
    policy = economics.policy_from_scenarios(scenarios(spark, data_dir))
    return write_dashboard(spark, scorecard_tiers(spark, data_dir), policy, folder or workspace(spark, "export", data_dir))


def export_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the dashboard files; return (output_name, row_count)."""
    written = export_dashboard_tables(spark, data_dir, folder)
    return written.groupBy("output_name").agg(F.count(F.lit(1)).alias("row_count"))


def export_stored_scores_job(spark: SparkSession, data_dir: str, folder: str | None = None,
                             training_folder: str | None = None) -> DataFrame:
    """Dashboard files from the scores that ``training_job`` stored, which runs first only if there are none."""
    trained = training_folder or _training_folder(spark, data_dir)
    if stages.latest_version(spark, f"{trained}/scored_borrowers") is None:
        training_job(spark, data_dir, trained)
    policy = economics.policy_from_scenarios(scenarios(spark, data_dir))
    return write_dashboard(spark, stages.read_table(spark, f"{trained}/scored_borrowers"), policy,
                           folder or workspace(spark, "export-stored-scores", data_dir))


def benefit_on_calibrated_scores(tiered: DataFrame, balance_at_risk: float | None, policy: economics.Policy,
                                 folder: str) -> DataFrame:
    """Store the calibration curve and every scored borrower's calibrated probability; return the benefit per tier."""
    spark = tiered.sparkSession
    curve = calibration.fit_calibration(features.labeled(tiered))
    stages.write_table(curve.to_frame(spark).coalesce(1), f"{folder}/calibration_curve")
    calibrated = tiered.where("default_proba is not null").select(
        "source_flag", "id", "serious_dlq_2yrs", "default_proba", "risk_tier",
        curve.apply(F.col("default_proba")).alias("calibrated_proba"))
    stored = spark.read.parquet(stages.write_table(calibrated, f"{folder}/calibrated_borrowers"))
    scores = economics.tier_statistics(stored).select("risk_tier", "mean_score", "observed_default_rate")
    benefit = economics.net_benefit_by_tier(stored.withColumn("default_proba", F.col("calibrated_proba")), balance_at_risk, policy)
    return benefit.join(scores, "risk_tier").select(
        "risk_tier", "borrowers", "mean_score", F.col("mean_default_proba").alias("mean_calibrated"), "observed_default_rate",
        "net_benefit").orderBy(tiers.tier_order())


def calibrated_benefit_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Collections benefit per tier on scorecard scores that are calibrated to observed default rates."""
    return benefit_on_calibrated_scores(
        scorecard_tiers(spark, data_dir), balance(spark, data_dir), economics.policy_from_scenarios(scenarios(spark, data_dir)),
        folder or workspace(spark, "calibrated-benefit", data_dir))


HORIZON_MONTHS = 12
HOLDOUT_FROM = datetime(2025, 1, 1, tzinfo=timezone.utc)
LOAN_TERMS = ("principal", "n_installments", "period_days")
LOAN_MODEL = models.BoostingParams(trees=40)


def loan_outcomes(loans_df: DataFrame, durations: DataFrame, borrower_features: DataFrame) -> DataFrame:
    """Every loan with what was known at origination, ``defaulted`` and its ``side``.

    A loan defaulted if it was first 90 days late within ``HORIZON_MONTHS``.
    Loans that were not observed that long are ``young`` and have no outcome;
    of the others, those from ``HOLDOUT_FROM`` on are the ``holdout`` and the
    earlier ones ``train``.  Features of unknown borrowers are missing.
    """
    defaulted = durations.where((F.col("event") == 1) & (F.col("duration_months") < HORIZON_MONTHS)).select(
        "loan_id", F.lit(1).alias("late"))
    owner = borrower_features.select("source_flag", F.col("id").alias("borrower_id"), *MODEL_FEATURES)
    days = servicing.whole_days(F.col("originated_at"), servicing.instant(servicing.SERVICING_CUTOFF))
    old = days >= HORIZON_MONTHS * servicing.MONTH_DAYS
    side = F.when(~old, "young").when(F.col("originated_at") < servicing.instant(HOLDOUT_FROM), "train").otherwise("holdout")
    rows = loans_df.join(defaulted, "loan_id", "left").join(owner, ["source_flag", "borrower_id"], "left")
    return rows.select("loan_id", *[F.col(c).cast("double").alias(c) for c in (*LOAN_TERMS, *MODEL_FEATURES)], side.alias("side"),
                       F.when(old, F.coalesce("late", F.lit(0))).alias("defaulted"))


def train_on_outcomes(outcomes: DataFrame, folder: str, params: models.BoostingParams = LOAN_MODEL) -> DataFrame:
    """Fit on ``train`` loans; store the model, its metrics on the holdout and the scores of young loans.

    Returns the scored holdout.  ``outcomes`` is stored first, since it is read for each of these.
    """
    spark, inputs = outcomes.sparkSession, (*LOAN_TERMS, *MODEL_FEATURES)
    rows = spark.read.parquet(stages.write_table(outcomes, f"{folder}/loan_outcomes"))
    # always in the same order, as the model samples rows by their place
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    train = rows.where("side = 'train'").repartition(parts, "loan_id").sortWithinPartitions("loan_id")
    if train.select("defaulted").distinct().count() < 2:
        raise ValueError("the loans to learn from need some that defaulted and some that did not")
    imputer = models.fit_median_imputer(train, inputs)
    fitted = models.train_boosted_trees(imputer.transform(train), params, inputs, "defaulted")
    stages.write_version(spark, f"{folder}/model", lambda path: fitted.save(f"{path}/model"))
    stages.write_table(spark.createDataFrame(list(imputer.medians.items()), "feature string, median double").coalesce(1),
                       f"{folder}/imputed_medians")
    scored = models.predict_default_proba(fitted, imputer.transform(rows.where("side <> 'train'")), inputs)
    stored = spark.read.parquet(stages.write_table(
        scored.select("loan_id", "side", "defaulted", "default_proba"), f"{folder}/scored_loans", partition_by=("side",)))
    holdout = stored.where("side = 'holdout'").select("loan_id", F.col("defaulted").cast("int").alias("defaulted"), "default_proba")
    record = metrics.evaluate_classifier(holdout.withColumnRenamed("loan_id", "id"), "loan_default", label_col="defaulted")
    stages.write_table(record.coalesce(1), f"{folder}/holdout_metrics")
    return holdout


def loan_default_training_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Predict at origination which loans default within twelve months; returns the younger, held-out loans with their scores."""
    outcomes = loan_outcomes(loans(spark, data_dir), observed_default_durations(spark, data_dir), feature_rows(spark, data_dir))
    return train_on_outcomes(outcomes, folder or workspace(spark, "loan-default-training", data_dir))
