"""Jobs over what models did in production: quality against late labels, and one log from both backends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.parsing import label_value, normalized_label
from metricwatch.operators.asof import asof_join
from metricwatch.operators.cleaning import drop_duplicate_rows, drop_keyless_rows
from metricwatch.plans.metrics import confusion_metrics
from metricwatch.schema import ENTITY, LABEL, LOG_COLUMNS, TIME
from metricwatch.session import configure_session, run_dir
from metricwatch.sources.csv_log import parse_log_lines
from metricwatch.sources.reports import write_table
from metricwatch.sources.tables import read_table

LABEL_AGE_SECONDS = 300


def labelled_predictions(log: DataFrame, readings: DataFrame, within_seconds: int = LABEL_AGE_SECONDS, target_rows: int = 200_000) -> DataFrame:
    """Log rows with ``is_anomaly`` of their server's latest reading, if one is recent enough. ``readings`` are raw rows."""
    labels = drop_duplicate_rows(drop_keyless_rows(readings)).select(ENTITY, F.col("_ts").alias(TIME), "line_id", label_value(LABEL).alias(LABEL))
    return asof_join(log, labels, ENTITY, TIME, "line_id", [LABEL], within_seconds, target_rows)


def production_label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each model version in production, against the labels that arrived with the readings."""
    configure_session(spark)
    log = read_table(spark, data_dir, "prediction_log").select("model_version", ENTITY, TIME, "prediction")
    labelled = labelled_predictions(log, read_table(spark, data_dir, "metric_readings"))
    counts = [F.count(F.lit(1)).alias("predictions"), F.count(LABEL).alias("labelled")]
    predicted = F.coalesce(normalized_label("prediction") == "anomaly", F.lit(False))
    return confusion_metrics(labelled.groupBy("model_version"), F.col(LABEL) == 1, predicted, *counts).drop("anomaly_rate")


def reconcile_logs(database: DataFrame, file: DataFrame) -> DataFrame:
    """One row per distinct content of both logs: ``backend``, ``source_id`` and the 13 log columns.

    Rows equal in all 13 columns are copies, nulls included; an absent and an empty request id are the same. A
    database row stays before a file row, then the one with the smallest id. Copies are combined before the shuffle.
    """
    request = F.when(F.col("request_id") != "", F.col("request_id")).alias("request_id")
    columns = [request if c == "request_id" else F.col(c) for c in LOG_COLUMNS]
    rows = database.select(F.lit("database").alias("backend"), F.col("log_id").alias("source_id"), *columns).unionByName(
        file.select(F.lit("file").alias("backend"), F.col("line_no").alias("source_id"), *columns)
    )
    kept = rows.groupBy(*LOG_COLUMNS).agg(F.min(F.struct("backend", "source_id")).alias("kept"))  # "database" sorts before "file"
    return kept.select("kept.backend", "kept.source_id", *LOG_COLUMNS)


def merge_prediction_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The complete prediction log after a database failure; the log is written to a new place, both sources stay as they are."""
    configure_session(spark)
    out_dir = out_dir or run_dir(spark, "merge_prediction_logs")
    file = parse_log_lines(read_table(spark, data_dir, "prediction_log_lines"))
    merged = reconcile_logs(read_table(spark, data_dir, "prediction_log"), file)
    write_table(merged, f"{out_dir}/merged")
    merged = spark.read.parquet(f"{out_dir}/merged")
    write_table(merged.select(*LOG_COLUMNS, F.to_date(TIME).alias("date")), f"{out_dir}/prediction_log", ["date"])
    return merged
