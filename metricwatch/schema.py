"""Column names, feature order, value ranges and table layouts shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

ENTITY = "server_id"
TIME = "timestamp"
LABEL = "is_anomaly"

# The six base metrics, in model feature order.
BASE_METRICS = [
    "cpu_usage",
    "memory_usage",
    "request_count",
    "error_rate",
    "avg_latency_ms",
    "p95_latency_ms",
]

ROLLING_FEATURES = [f"{m}_roll_mean_3" for m in BASE_METRICS]
INTERACTION_FEATURES = ["latency_error_interaction", "traffic_error_pressure"]

# The 14 model features, in the order the model and the reports use.
FEATURES = BASE_METRICS + ROLLING_FEATURES + INTERACTION_FEATURES

# Inclusive legal range of each base metric; None means unbounded.
METRIC_RANGES: dict[str, tuple[float, float | None]] = {
    "cpu_usage": (0.0, 100.0),
    "memory_usage": (0.0, 100.0),
    "request_count": (0.0, None),
    "error_rate": (0.0, 1.0),
    "avg_latency_ms": (0.0, None),
    "p95_latency_ms": (0.0, None),
}

# Raw metric columns as landed, in file order (all text).
RAW_COLUMNS = [TIME, ENTITY] + BASE_METRICS + [LABEL]

# Cell texts that count as missing, compared after trimming and lower-casing.
NULL_TOKENS = ["", "na", "n/a", "null", "none", "nan"]

# The prediction log's current 13-column layout, in file order.
LOG_COLUMNS = [
    "timestamp",
    "request_id",
    "server_id",
    *BASE_METRICS,
    "prediction",
    "anomaly_score",
    "risk_level",
    "model_version",
]
# The legacy 12-column layout lacks request_id.
LEGACY_LOG_COLUMNS = [c for c in LOG_COLUMNS if c != "request_id"]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("server_id", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in BASE_METRICS],
        T.StructField("prediction", T.StringType()),
        T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("model_version", T.StringType()),
    ]
)

HEURISTIC_VERSION = "heuristic"

# Default thresholds of the monitoring jobs.
DRIFT_THRESHOLD = 0.2
PARITY_GAP_THRESHOLD = 0.2
PARITY_RATIO_THRESHOLD = 0.8
ANOMALY_SCORE_CUTOFF = -0.35
HIGH_RISK_CUTOFF = -0.55
