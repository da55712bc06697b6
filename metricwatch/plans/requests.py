"""Jobs over detection requests, the API request log and the CSV log backend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.operators.admission import admit_and_score
from metricwatch.operators.features import point_feature_columns
from metricwatch.operators.quantiles import grouped_quantiles
from metricwatch.operators.telemetry import (
    LATENCY_BOUNDS,
    bucket_quantile,
    cumulative_by_time,
    floor_time,
    histogram_rows,
)
from metricwatch.functions.parsing import normalized_label
from metricwatch.schema import FEATURES, LOG_COLUMNS
from metricwatch.session import configure_session, job_dir, run_dir, stage
from metricwatch.sources import csv_log, request_log
from metricwatch.sources.reports import append_new_rows, replace_table
from metricwatch.sources.tables import read_table
from metricwatch.sources.webhooks import alert_elements

SCORED_REQUEST_COLUMNS = [
    "request_id", "received_at", "server_id", "accepted", "reasons", "prediction", "anomaly_score", "risk_level", "model_version",
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, data_dir, name)


def point_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """History-free 14-feature vector of each request."""
    req = point_feature_columns(_table(spark, data_dir, "detect_requests"))
    return req.select("request_id", "received_at", F.array(*[F.col(f) for f in FEATURES]).alias("features"))


def log_rows(scored: DataFrame) -> DataFrame:
    """Accepted, scored requests in the prediction log's 13-column layout."""
    return scored.filter("accepted").select(
        F.col("received_at").alias("timestamp"), *[c for c in LOG_COLUMNS if c != "timestamp"]
    )


def write_scored(scored: DataFrame, out_dir: str) -> None:
    """Append accepted rows to the log and rejected rows, with reasons, to quarantine; both by date, and nothing twice."""
    append_new_rows(log_rows(scored).withColumn("date", F.to_date("timestamp")), f"{out_dir}/prediction_log")
    rejected = scored.filter(~F.col("accepted")).drop("prediction", "anomaly_score", "risk_level", "model_version")
    append_new_rows(rejected.withColumn("date", F.to_date("received_at")), f"{out_dir}/quarantine")


def score_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, quarantine and score every request; accepted rows that the prediction log doesn't hold yet are added to it."""
    out_dir = out_dir or job_dir(spark, "score_requests", data_dir)
    scored = admit_and_score(_table(spark, data_dir, "detect_requests")).transform(stage)
    write_scored(scored, out_dir)
    return scored.select(*SCORED_REQUEST_COLUMNS)


def read_request_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed request events; lines that do not parse go to a quarantine table."""
    out_dir = out_dir or job_dir(spark, "read_request_log", data_dir)
    lines = _table(spark, data_dir, "request_log")
    replace_table(request_log.unparsed_lines(lines), f"{out_dir}/unparsed")
    return request_log.request_events(lines)


def trace_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request outcome event with its logged prediction(s), matched by request id."""
    events = request_log.distinct_completions(_table(spark, data_dir, "request_log"))
    log = _table(spark, data_dir, "prediction_log").filter(F.col("request_id").isNotNull() & (F.col("request_id") != ""))
    log = log.select(F.col("request_id").alias("_rid"), "log_id", "prediction", "anomaly_score")
    joined = events.join(log, events["request_id"] == log["_rid"], "left")
    return joined.select("request_id", "event_time", "path", "status_code", "duration_ms", "log_id", "prediction", "anomaly_score")


def read_mixed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layout found on each line of the CSV log backend."""
    return csv_log.line_kinds(_table(spark, data_dir, "prediction_log_lines")).select("line_no", "kind", "fields")


def log_migration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the mixed-layout CSV log in the current layout at a new location.

    Nothing is rewritten when every data line is already current.
    """
    out_dir = out_dir or run_dir(spark, "log_migration")
    lines = _table(spark, data_dir, "prediction_log_lines")
    kinds = csv_log.line_kinds(lines)
    migrated = csv_log.parse_log_lines(lines)
    needs = kinds.filter(F.col("kind").isin("legacy", "bad")).limit(1).count() > 0
    headers = kinds.filter(F.col("kind") == "header").filter(~F.col("line").startswith(",".join(LOG_COLUMNS))).limit(1).count() > 0
    if needs or headers:
        migrated.orderBy("line_no").drop("line_no").write.mode("overwrite").option("header", True).csv(f"{out_dir}/prediction_log")
    return migrated


def service_counters(spark: SparkSession, data_dir: str, step_seconds: int = 15) -> DataFrame:
    """Running totals of scoring requests, errors and predictions per class, per 15 s step."""
    req = request_log.scoring_requests(_table(spark, data_dir, "request_log")).filter(F.col("event_time").isNotNull())
    req = req.select(
        floor_time("event_time", step_seconds).alias("bucket_start"),
        F.lit(1).alias("requests_total"),
        F.col("is_error").cast("int").alias("errors_total"),
        F.lit(0).alias("normal_total"),
        F.lit(0).alias("anomaly_total"),
    )
    log = _table(spark, data_dir, "prediction_log")
    p = normalized_label("prediction")
    preds = log.select(
        floor_time("timestamp", step_seconds).alias("bucket_start"),
        F.lit(0).alias("requests_total"),
        F.lit(0).alias("errors_total"),
        F.coalesce(p == "normal", F.lit(False)).cast("int").alias("normal_total"),
        F.coalesce(p == "anomaly", F.lit(False)).cast("int").alias("anomaly_total"),
    )
    cols = ["requests_total", "errors_total", "normal_total", "anomaly_total"]
    buckets = req.unionByName(preds).groupBy("bucket_start").agg(*[F.sum(c).alias(c) for c in cols])
    return cumulative_by_time(buckets, "bucket_start", cols).select("bucket_start", *cols)


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring request counts per sliding window: 1 minute by 15 s, and 15 minutes by 1 minute."""
    req = request_log.scoring_requests(_table(spark, data_dir, "request_log")).filter(F.col("event_time").isNotNull())
    out = None
    for length, slide in ((60, 15), (900, 60)):
        w = req.groupBy(F.window("event_time", f"{length} seconds", f"{slide} seconds").alias("w")).agg(
            F.count(F.lit(1)).alias("requests")
        )
        w = w.select(
            F.lit(length).alias("length_seconds"),
            F.col("w.start").alias("window_start"),
            "requests",
            (F.col("requests") / F.lit(float(length))).alias("rate"),
        )
        out = w if out is None else out.unionByName(w)
    return out


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative latency histogram of scoring requests per 5-minute window."""
    req = request_log.scoring_requests(_table(spark, data_dir, "request_log")).filter(F.col("event_time").isNotNull())
    req = req.select(floor_time("event_time", 300).alias("window_start"), (F.col("duration_ms") / 1000.0).alias("_s"))
    return histogram_rows(req, "window_start", "_s").select("window_start", "le", "cumulative_count", "sum_seconds", "count")


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, failures, throughput and exact latency percentiles per path and overall."""
    events = request_log.distinct_completions(_table(spark, data_dir, "request_log"))
    events = stage(events.select("path", "event_time", "duration_ms", request_log.error_flag().alias("_fail")))
    t = F.unix_micros("event_time")

    def totals(grouped):
        return grouped.agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if("_fail").alias("failures"),
            ((F.max(t) - F.min(t)) / 1e6).alias("_span"),
            F.max("duration_ms").alias("max_ms"),
        )

    per_path = totals(events.groupBy("path"))
    overall = totals(events.groupBy()).withColumn("path", F.lit(None).cast("string"))
    counts = per_path.unionByName(overall)
    q_path = grouped_quantiles(events, ["path"], "duration_ms", [0.5, 0.95, 0.99])
    q_all = grouped_quantiles(events.withColumn("_all", F.lit(1)), ["_all"], "duration_ms", [0.5, 0.95, 0.99])
    q_all = q_all.withColumn("path", F.lit(None).cast("string")).drop("_all")
    q = q_path.unionByName(q_all).groupBy("path").pivot("_p", [0, 1, 2]).agg(F.first("quantile"))
    q = q.select("path", F.col("0").alias("p50_ms"), F.col("1").alias("p95_ms"), F.col("2").alias("p99_ms"))
    out = counts.join(q, counts["path"].eqNullSafe(q["path"]), "left").drop(q["path"])
    return out.select(
        "path",
        "requests",
        "failures",
        F.coalesce(F.try_divide(F.col("failures"), F.col("requests")), F.lit(0.0)).alias("failure_rate"),
        F.when(F.col("_span") > 0, F.col("requests") / F.col("_span")).alias("requests_per_s"),
        "p50_ms",
        "p95_ms",
        "p99_ms",
        "max_ms",
    )


def approximate_latency_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 per path and day from bounded-memory sketches."""
    events = request_log.distinct_completions(_table(spark, data_dir, "request_log")).filter(F.col("event_time").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    grouped = events.groupBy("path", F.to_date("event_time").alias("date")).agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return grouped.select("path", "date", "requests", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50_ms", "p95_ms", "p99_ms"])])


def request_outcome_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: requests received, unauthorized, rejected, failed, completed and logged."""
    cols = ["received", "unauthorized", "rejected", "failed", "completed", "logged"]

    def tagged(df, date_col, **values):
        return df.select(F.to_date(date_col).alias("date"), *[F.lit(0).alias(c) if c not in values else values[c].cast("int").alias(c) for c in cols])

    received = tagged(_table(spark, data_dir, "detect_requests"), "received_at", received=F.lit(1))
    events = request_log.distinct_completions(_table(spark, data_dir, "request_log")).filter(
        (F.col("method") == "POST") & (F.col("path") == "/detect") & F.col("event_time").isNotNull()
    )
    s = F.col("status_code")
    outcomes = tagged(
        events,
        "event_time",
        unauthorized=F.coalesce(s == 401, F.lit(False)),
        rejected=F.coalesce(s == 422, F.lit(False)),
        failed=request_log.error_flag(),
        completed=F.coalesce(s == 200, F.lit(False)),
    )
    logged = tagged(_table(spark, data_dir, "prediction_log"), "timestamp", logged=F.lit(1))
    return received.unionByName(outcomes).unionByName(logged).groupBy("date").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


DEFAULT_ALLOW = ["DataDriftDetected", "HighAnomalyRate"]


def retrain_triggers(spark: SparkSession, data_dir: str, allow: list[str] | None = None) -> DataFrame:
    """Firing alerts on the retraining allow-list, with a run id; empty list allows all."""
    allow = DEFAULT_ALLOW if allow is None else allow
    joined = alert_elements(_table(spark, data_dir, "alert_webhooks"), allow)
    run_id = F.concat(
        F.lit("alertmanager__"),
        F.regexp_replace("alertname", r"[^\p{L}\p{N}]", "_"),
        F.lit("__"),
        F.date_format("received_at", "yyyyMMdd'T'HHmmssSSSSSS'Z'"),
    )
    return joined.filter("is_match").select("received_at", "position", "alertname", "fingerprint", run_id.alias("run_id"), "received", "matched")


def alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route alerts: per 5-minute window, name and severity, with firing and resolved counts."""
    elements = alert_elements(_table(spark, data_dir, "alert_webhooks"))
    receiver = F.when(F.col("severity").isin("warning", "critical"), F.lit("webhook")).otherwise(F.lit("default"))
    grouped = elements.groupBy(floor_time("received_at", 300).alias("window_start"), "alertname", "severity").agg(
        F.count_if(F.col("status") == "firing").alias("firing"), F.count_if(F.col("status") == "resolved").alias("resolved")
    )
    return grouped.select("window_start", "alertname", "severity", receiver.alias("receiver"), "firing", "resolved")
