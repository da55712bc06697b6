"""Model jobs: forest training, thresholds, scoring, the registry and the full training run."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.operators import registry
from metricwatch.operators.admission import admit_and_score
from metricwatch.operators.drift import unpivot_features
from metricwatch.operators.explain import forest_impacts, top_impacts
from metricwatch.operators.features import point_feature_columns
from metricwatch.operators.forest import average_path_length, raw_scores, scaled_columns
from metricwatch.operators.quantiles import grouped_medians
from metricwatch.operators.shap import LeafPaths, shap_impacts
from metricwatch.plans import metrics as metric_jobs
from metricwatch.plans.drift import feature_drift_frame
from metricwatch.plans.forests import (
    contamination,
    fit_and_save,
    load_forest,
    models_dir,
    newest_model,
    save_forest,
    saved_models,
    score_rows,
    scored_by_own_version,
    train_forest,
    training_features,
    version_forest,
)
from metricwatch.plans.promotion import append_events, registry_events
from metricwatch.schema import FEATURES, HEURISTIC_VERSION, LABEL
from metricwatch.session import configure_session, run_dir, stage
from metricwatch.sources.reports import replace_report, write_table
from metricwatch.sources.tables import read_table

def next_version(spark: SparkSession, data_dir: str) -> str:
    return f"v{registry_events(spark, data_dir).select('version').distinct().count() + 1}"


def newest_forest(spark: SparkSession, data_dir: str, features: DataFrame | None = None):
    """The newest saved forest; one is fitted first if there is none, on ``features`` if they have been written already."""
    configure_session(spark)
    return load_forest(spark, models_dir(spark, data_dir), newest_model(spark, data_dir, next_version, features))


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 150 isolation trees on the standardized training features, save the forest and return its nodes."""
    configure_session(spark)
    model = fit_and_save(spark, data_dir, next_version(spark, data_dir))
    return spark.read.parquet(f"{models_dir(spark, data_dir)}/{model['model_id']}/nodes")


def forest_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision offset of the newest saved forest and the share of training rows it flags."""
    forest = newest_forest(spark, data_dir)
    return spark.createDataFrame([(forest.offset, forest.flagged_share)], "offset double, flagged_share double")


def training_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: float = 0.2) -> DataFrame:
    """Validate, clean, featurize, fit, evaluate, gate against the incumbent and check drift."""
    configure_session(spark)
    out_dir = out_dir or run_dir(spark, "training_job")
    metric_jobs.metric_quality_report(spark, data_dir, out_dir=out_dir)
    clean, features = training_features(spark, data_dir)
    write_table(clean.withColumn("date", F.to_date("timestamp")), f"{out_dir}/clean", partition_by=["date"])
    write_table(features.withColumn("date", F.to_date("timestamp")), f"{out_dir}/features", partition_by=["date"])

    forest = train_forest(features, contamination(clean), keep=["line_id", LABEL])
    scored = forest.training_scores.withColumn("_flag", F.col("raw_score") - F.lit(forest.offset) < 0)
    quality = metric_jobs.confusion_metrics(scored.groupBy(), F.col(LABEL) == 1, F.col("_flag")).first()

    events = registry_events(spark, data_dir).transform(stage)
    incumbent = registry.production_version(events)
    inc_metrics = None
    if incumbent is not None:
        row = registry.candidate_metrics(events).filter(F.col("version") == incumbent).first()
        inc_metrics = row["metrics"] if row else None
    forest.version = version = f"v{events.select('version').distinct().count() + 1}"
    inc_f1 = (inc_metrics["f1_score"] if inc_metrics else None) or 0.0
    passed = incumbent is None or (
        (quality["f1_score"] or 0.0) > inc_f1
        and (quality["recall"] or 0.0) >= registry.MIN_RECALL
        and (quality["false_positive_rate"] if quality["false_positive_rate"] is not None else 1.0) <= registry.MAX_FALSE_POSITIVE_RATE
    )

    drift = feature_drift_frame(version_features(spark, data_dir, incumbent), features, threshold).transform(stage)
    replace_report(drift, f"{out_dir}/drift_report")
    max_psi = drift.agg(F.max("psi")).first()[0]

    metrics = {k: quality[k] for k in ("precision", "recall", "f1_score", "false_positive_rate")}
    save_forest(forest, features, models_dir(spark, data_dir), "training run", version if passed else None, metrics)
    last = events.agg(F.max("event_seq")).first()[0] or 0
    appended = [(last + 1, None, version, "Candidate", metrics, forest.rows)]
    appended.append((last + 2, None, version, "Production" if passed else "Rejected", None, None))
    appended = spark.createDataFrame(appended, registry.EVENT_SCHEMA).withColumn("event_time", F.current_timestamp())
    append_events(spark, data_dir, appended, last)

    return spark.createDataFrame(
        [
            (
                forest.rows,
                forest.contamination,
                forest.flagged_share,
                quality["precision"],
                quality["recall"],
                quality["f1_score"],
                quality["false_positive_rate"],
                bool(passed),
                version if passed else None,
                float(max_psi) if max_psi is not None else None,
            )
        ],
        "rows_trained bigint, contamination double, flagged_share double, precision double, recall double, f1_score double, "
        "false_positive_rate double, promoted boolean, new_version string, max_feature_psi double",
    )


def version_features(spark: SparkSession, data_dir: str, version: str | None) -> DataFrame:
    """Training features of a version: those of the data folder, else those saved with its forest."""
    stored = read_table(spark, data_dir, "reference_features").filter(F.col("model_version") == version)
    root = models_dir(spark, data_dir)
    model = saved_models(spark, root).filter((F.col("registered_version") == version) & (F.col("origin") == "training run")).first()
    if model is None or not stored.isEmpty():
        return stored
    return spark.read.parquet(f"{root}/{model['model_id']}/reference_features")


def model_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finished training run with its parameters, metrics and registered version; trains once if there is none."""
    configure_session(spark)
    finished = F.col("origin") == "training run"
    if saved_models(spark, models_dir(spark, data_dir)).filter(finished).isEmpty():
        training_job(spark, data_dir)
    return saved_models(spark, models_dir(spark, data_dir)).filter(finished).select(
        F.col("model_id").alias("run_id"),
        "trained_at",
        F.lit("IsolationForest").alias("model_type"),
        "n_estimators",
        "random_state",
        "contamination",
        "training_rows",
        "precision",
        "recall",
        "f1_score",
        "false_positive_rate",
        F.round("anomaly_rate", 6).alias("anomaly_rate"),
        "registered_version",
    )


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every logged request's point features with the newest saved forest."""
    forest = newest_forest(spark, data_dir)
    log = point_feature_columns(read_table(spark, data_dir, "prediction_log"))
    return score_rows(log, forest, ["log_id"]).select("log_id", "anomaly_score", "prediction", "risk_level", "model_version")


def forest_explain_predictions(spark: SparkSession, data_dir: str, top_n: int = 8) -> DataFrame:
    """Top features of each logged request by the change of its forest score at the feature's training median."""
    configure_session(spark)
    root = models_dir(spark, data_dir)
    model = newest_model(spark, data_dir, next_version)
    forest = load_forest(spark, root, model)
    trained_on = spark.read.parquet(f"{root}/{model['model_id']}/reference_features")
    medians = grouped_medians(unpivot_features(trained_on, FEATURES, []), ["feature"], "value")
    log = point_feature_columns(read_table(spark, data_dir, "prediction_log")).select("log_id", *FEATURES)
    explained = top_impacts(forest_impacts(log, medians, forest), ["log_id", "anomaly_score"], top_n)
    report = explained.select(
        "log_id", "rank", "feature", F.round("value", 6).alias("value"), F.round("impact", 6).alias("impact"), "direction", "anomaly_score"
    )
    path = f"{run_dir(spark, 'forest_explain_predictions')}/report"
    write_table(report, path)
    return spark.read.parquet(path)


def registry_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production version in force after each registry event, with archived versions."""
    configure_session(spark)
    events = read_table(spark, data_dir, "model_events")
    return registry.registry_state(events).select("event_seq", "event_time", "production_version", "archived_version")


def promotion_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each candidate beats the production incumbent."""
    configure_session(spark)
    return registry.promotion_gate(read_table(spark, data_dir, "model_events"))


def versions_at(requests: DataFrame, events: DataFrame, time_col: str) -> DataFrame:
    """Add ``production_version``: the one in force after the latest event at or before each row's time.

    The registry holds a few events per training run, so its changes of version enter the
    plan as literals and no row has to move.
    """
    state = registry.registry_state(events).filter(F.col("event_time").isNotNull()).orderBy("event_time", "event_seq")
    changes = []
    for at, version in state.select(F.unix_micros("event_time"), "production_version").collect():
        if version != (changes[-1][1] if changes else None):
            changes.append((at, version))
    if not changes:
        return requests.withColumn("production_version", F.lit(None).cast("string"))
    known = F.array(*[F.struct(F.lit(at).alias("at"), F.lit(v).cast("string").alias("version")) for at, v in changes])
    passed = F.filter(known, lambda change: change["at"] <= F.unix_micros(F.col(time_col)))
    return requests.withColumn("production_version", F.try_element_at(passed, F.lit(-1))["version"])


def score_by_version(accepted: DataFrame, forest_of, keep: list[str] = ["request_id", "received_at"]) -> DataFrame:
    """Score each row with the forest of its ``production_version``, or by the rule where ``forest_of`` gives none."""
    versions = [r[0] for r in accepted.select("production_version").distinct().collect()]  # at most the registry's versions
    forests = {v: forest_of(v) for v in versions if v is not None}
    forests = {v: forest for v, forest in forests.items() if forest is not None}
    by_rule = F.col("production_version").isNull() | ~F.col("production_version").isin(*forests)
    result = accepted.filter(by_rule).select(*keep, F.lit(HEURISTIC_VERSION).alias("model_version"), "anomaly_score", "prediction", "risk_level")
    if not forests:
        return result
    rows = point_feature_columns(accepted.select(*keep, "production_version", *[m for m in FEATURES[:6] if m not in keep]))
    return result.unionByName(scored_by_own_version(rows, forests, "production_version", keep))


def score_with_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accepted requests with the saved forest in production at arrival, else by the rule."""
    configure_session(spark)
    requests = admit_and_score(read_table(spark, data_dir, "detect_requests")).filter("accepted")
    with_version = versions_at(requests, registry_events(spark, data_dir), "received_at").transform(stage)
    return score_by_version(with_version, lambda version: version_forest(spark, data_dir, version))


def tree_shap_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negated TreeSHAP values, in path-length units, of each log row the newest saved forest flags."""
    forest = newest_forest(spark, data_dir)
    log = point_feature_columns(read_table(spark, data_dir, "prediction_log"))
    scaled = scaled_columns(log.select("log_id", *FEATURES), forest.scaler)
    bc = spark.sparkContext.broadcast(forest.arrays)
    scores = raw_scores(scaled, bc, ["log_id", *FEATURES])
    flagged = scores.filter(F.col("raw_score") - F.lit(forest.offset) < 0)
    # leaf paths: at most trees x 256 leaves of depth <= 8, broadcast like the forest itself
    paths = LeafPaths(forest.nodes, FEATURES, lambda row: row.depth + float(average_path_length(np.array([float(row.size)]))[0]))
    return shap_impacts(flagged, spark.sparkContext.broadcast(paths), ["log_id"])
