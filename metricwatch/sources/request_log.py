"""The API's JSON request log: one JSON object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every key is read as text, so a value of an unexpected type never voids the line;
# typed columns are cast afterwards.
RAW_EVENT_SCHEMA = (
    "timestamp string, level string, logger string, message string, request_id string, "
    "method string, path string, status_code string, duration_ms string, host string, "
    "backend string, exception string, _corrupt_record string"
)
EVENT_COLUMNS = [
    "event_time",
    "level",
    "logger",
    "message",
    "request_id",
    "method",
    "path",
    "status_code",
    "duration_ms",
    "host",
    "backend",
]
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each line; adds ``_valid`` (a JSON object with a parseable timestamp)."""
    j = F.from_json(F.col(line_col), RAW_EVENT_SCHEMA, _OPTIONS)
    parsed = lines.withColumn("_j", j)
    event_time = F.col("_j.timestamp").try_cast("timestamp")
    is_object = F.trim(F.col(line_col)).startswith("{")
    valid = F.col("_j").isNotNull() & F.col("_j._corrupt_record").isNull() & is_object
    return parsed.select(
        "*",
        event_time.alias("event_time"),
        *[F.col(f"_j.{c}").alias(c) for c in ["level", "logger", "message", "request_id", "method", "path"]],
        F.col("_j.status_code").try_cast("int").alias("status_code"),
        F.col("_j.duration_ms").try_cast("double").alias("duration_ms"),
        F.col("_j.host").alias("host"),
        F.col("_j.backend").alias("backend"),
        F.coalesce(valid, F.lit(False)).alias("_json_ok"),
    ).drop("_j")


def request_events(lines: DataFrame) -> DataFrame:
    """Typed events of the lines that parse (repeated lines give repeated rows)."""
    parsed = parse_lines(lines)
    return parsed.filter(F.col("_json_ok") & F.col("event_time").isNotNull()).select(*EVENT_COLUMNS)


def unparsed_lines(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines)
    return parsed.filter(~(F.col("_json_ok") & F.col("event_time").isNotNull())).select("line")


def distinct_completions(lines: DataFrame) -> DataFrame:
    """Request outcome events (completed or failed), each distinct line once."""
    parsed = parse_lines(lines.select("line").distinct())
    return parsed.filter(
        F.col("_json_ok") & F.col("message").isin("request_completed", "request_failed")
    ).select(*EVENT_COLUMNS)


def scoring_requests(lines: DataFrame) -> DataFrame:
    """Requests that reach the scoring handler: POST /detect outcomes except 401 and 422.

    Adds ``is_error``: a 5xx status or a failed request.
    """
    events = distinct_completions(lines).filter(
        (F.col("method") == "POST")
        & (F.col("path") == "/detect")
        & ~F.coalesce(F.col("status_code").isin(401, 422), F.lit(False))
    )
    return events.withColumn("is_error", error_flag())


def error_flag() -> F.Column:
    return F.coalesce(F.col("status_code") >= 500, F.lit(False)) | (F.col("message") == "request_failed")
