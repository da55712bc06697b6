"""Find valid requests whose prediction never reached the log, score them and complete the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.operators.admission import admit_and_score
from metricwatch.plans.forests import version_forest
from metricwatch.plans.model import score_by_version, versions_at
from metricwatch.plans.promotion import registry_events
from metricwatch.plans.requests import log_rows
from metricwatch.schema import BASE_METRICS, ENTITY
from metricwatch.session import configure_session, job_dir, stage
from metricwatch.sources.reports import append_new_rows
from metricwatch.sources.request_log import parse_lines
from metricwatch.sources.tables import read_table


def missing_requests(requests: DataFrame, log: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted requests without a row in ``log``, scored by the rule, with ``api_failed``: whether the API reported a failure.

    A logged row without a request id stands for the requests with its server and metrics. Retries give one row, with the earliest
    time. Requests that the API refused as unauthorized are left out.
    """
    content = [ENTITY, *BASE_METRICS]
    first = requests.groupBy("request_id", *content).agg(F.min("received_at").alias("received_at"))
    accepted = admit_and_score(first).filter("accepted")
    named = F.coalesce(F.col("request_id") != "", F.lit(False))
    missing = accepted.join(log.filter(named).select("request_id"), "request_id", "left_anti")
    missing = missing.join(log.filter(~named).select(*content), content, "left_anti")

    status = F.col("status_code")
    calls = parse_lines(lines.select("line")).filter(F.col("_json_ok") & (F.col("method") == "POST") & (F.col("path") == "/detect"))
    calls = calls.filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.max(F.coalesce(status == 401, F.lit(False))).alias("_refused"),
        F.max(F.coalesce(F.col("message") == "request_failed", F.lit(False)) | F.coalesce(status >= 500, F.lit(False))).alias("api_failed"),
    )
    seen = missing.join(calls, "request_id", "left").fillna(False, ["_refused", "api_failed"])
    return seen.filter(~F.col("_refused")).drop("_refused")


def recover_missing_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the requests that are missing from the log with the model in production at their arrival, and add them to the kept log."""
    configure_session(spark)
    tables = [read_table(spark, data_dir, name) for name in ("detect_requests", "prediction_log", "request_log")]
    missing = versions_at(missing_requests(*tables), registry_events(spark, data_dir), "received_at").transform(stage)
    keep = ["request_id", "received_at", ENTITY, "api_failed", *BASE_METRICS]
    scored = score_by_version(missing, lambda version: version_forest(spark, data_dir, version), keep).transform(stage)
    rows = log_rows(scored.withColumn("accepted", F.lit(True))).withColumn("date", F.to_date("timestamp"))
    log_dir = out_dir or job_dir(spark, "recover_missing_predictions", data_dir)
    append_new_rows(rows, f"{log_dir}/prediction_log", ["timestamp", "request_id", ENTITY, *BASE_METRICS])
    return scored.select(*keep[:4], "model_version", "anomaly_score", "prediction", "risk_level")
