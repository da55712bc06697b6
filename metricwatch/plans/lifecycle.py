"""Explanations, reference statistics, retraining decisions and the log backends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.operators import registry
from metricwatch.operators.drift import unpivot_features
from metricwatch.operators.explain import substitution_impacts, top_impacts
from metricwatch.operators.features import point_feature_columns
from metricwatch.operators.quantiles import grouped_medians
from metricwatch.plans import model
from metricwatch.plans.drift import production_drift_frame
from metricwatch.plans.requests import log_rows
from metricwatch.operators.admission import admit_and_score
from metricwatch.schema import FEATURES, HEURISTIC_VERSION, LOG_COLUMNS
from metricwatch.session import configure_session, run_dir, stage
from metricwatch.sources import csv_log
from metricwatch.sources.jdbc import append_jdbc, empty_log, read_jdbc
from metricwatch.sources.reports import replace_report, write_table
from metricwatch.sources.tables import read_table


def reference_medians_frame(references: DataFrame) -> DataFrame:
    long = unpivot_features(references, FEATURES, ["model_version"])
    return grouped_medians(long, ["model_version", "feature"], "value")


def reference_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each training feature per model version (the neutral value of explanations)."""
    configure_session(spark)
    return reference_medians_frame(read_table(spark, data_dir, "reference_features")).select("model_version", "feature", "median")


def explain_predictions(spark: SparkSession, data_dir: str, model_version: str = "v1", top_n: int = 8) -> DataFrame:
    """Top features of each rule-scored log row by the score change at the reference median."""
    configure_session(spark)
    refs = read_table(spark, data_dir, "reference_features").filter(F.col("model_version") == model_version)
    med = reference_medians_frame(refs)
    medians = med.groupBy().agg(
        *[F.coalesce(F.max(F.when(F.col("feature") == f, F.col("median"))), F.lit(0.0)).alias(f"_med_{f}") for f in FEATURES]
    )
    log = read_table(spark, data_dir, "prediction_log").filter(F.col("model_version") == HEURISTIC_VERSION)
    points = point_feature_columns(log.select("log_id", *FEATURES[:6]))
    return top_impacts(substitution_impacts(points, medians), ["log_id"], top_n)


def retrain_on_drift(
    spark: SparkSession, data_dir: str, threshold: float = 0.2, force: bool = False, out_dir: str | None = None
) -> DataFrame:
    """Retrain when production drift is found (or when forced) and report the decision."""
    configure_session(spark)
    out_dir = out_dir or run_dir(spark, "retrain_on_drift")
    events = read_table(spark, data_dir, "model_events")
    version = registry.production_version(events)
    refs = read_table(spark, data_dir, "reference_features").filter(F.col("model_version") == version)
    drift = production_drift_frame(read_table(spark, data_dir, "prediction_log"), refs, threshold).transform(stage)
    replace_report(drift, f"{out_dir}/drift_report")
    row = drift.first()
    detected = bool(row["drift_detected"]) if row else False
    score = row["max_drift_score"] if row else None
    triggered = force or detected
    reason = "forced" if force else ("drift_detected" if detected else "no_drift")
    trained = None
    if triggered:
        trained = model.training_job(spark, data_dir, out_dir=f"{out_dir}/training").first()["new_version"]
    return spark.createDataFrame(
        [(detected, triggered, reason, score, trained)],
        "drift_detected boolean, retrain_triggered boolean, reason string, max_drift_score double, trained_version string",
    )


def append_prediction_log(scored_rows: DataFrame, file_dir: str, database_url: str | None = None, table: str = "prediction_logs") -> str:
    """Append scored rows to the database log; if the database is unset or fails before the
    write starts, append them to the file log instead. Returns the backend used."""
    rows = log_rows(scored_rows)
    if database_url:
        try:
            append_jdbc(rows, database_url, table)
            return "database"
        except Exception:
            pass
    write_table(rows.withColumn("date", F.to_date("timestamp")), file_dir, partition_by=["date"], mode="append")
    return "file"


def append_prediction_log_jdbc(spark: SparkSession, data_dir: str, database_url: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score the requests, append accepted rows to the log backend and report it."""
    configure_session(spark)
    out_dir = out_dir or run_dir(spark, "append_prediction_log")
    scored = admit_and_score(read_table(spark, data_dir, "detect_requests")).transform(stage)
    backend = append_prediction_log(scored, f"{out_dir}/prediction_log", database_url)
    appended = scored.filter("accepted").count()
    return spark.createDataFrame([(backend, appended)], "backend string, rows bigint")


def load_prediction_log(spark: SparkSession, data_dir: str, database_url: str | None = None, table: str = "prediction_logs") -> DataFrame:
    """The log from the database when it has rows, else the file backend, else an empty table.

    Without a database URL the stored log table stands in as the primary store. Never both.
    """
    configure_session(spark)
    primary = None
    if database_url:
        try:
            primary = read_jdbc(spark, database_url, table).select(*LOG_COLUMNS)
        except Exception:
            primary = None
    else:
        primary = read_table(spark, data_dir, "prediction_log").select(*LOG_COLUMNS)
    if primary is not None and primary.limit(1).count() > 0:
        return primary.withColumn("backend", F.lit("database"))
    lines = csv_log.parse_log_lines(read_table(spark, data_dir, "prediction_log_lines")).select(*LOG_COLUMNS)
    if lines.limit(1).count() > 0:
        return lines.withColumn("backend", F.lit("file"))
    return empty_log(spark).withColumn("backend", F.lit("empty"))
