"""The feature table kept up to date day by day, against a table computed anew. Readings are made up for the test."""

import datetime as dt
import random

import pytest

from metricwatch.operators.cleaning import clean_readings
from metricwatch.operators.features import feature_rows
from metricwatch.plans.metrics import FEATURE_TABLE_COLUMNS, clean_metrics_strict
from metricwatch.streaming.detect import stream_detect

RAW = (
    "line_id bigint, source_file string, ingested_at timestamp, timestamp string, server_id string, cpu_usage string, "
    "memory_usage string, request_count string, error_rate string, avg_latency_ms string, p95_latency_ms string, is_anomaly string"
)


def landed_rows():
    """Six landing days with late, repeated and unusable readings, and servers that pause for days."""
    r = random.Random(8)
    rows = []
    for day in range(1, 7):
        for server in ("a", "b", "rare"):
            for _ in range(1 if server == "rare" else r.randint(0, 9)):
                late = r.choice([0, 0, 0, 1, 2, 4])
                at = dt.datetime(2026, 1, 10 + day - late, r.randint(0, 23), 5 * r.randint(0, 11))
                rows.append((day, at.strftime("%Y-%m-%dT%H:%M:%SZ"), server, str(r.randint(-5, 110))))
        rows += [(day, *r.choice(rows)[1:]) for _ in range(2)]  # landed again
        rows += [(day, "not-a-time", "a", "1"), (day, "2026-01-10T00:00:00Z", None, "1")]
    landed = lambda day: dt.datetime(2026, 1, 10 + day, 3, tzinfo=dt.timezone.utc)
    return [(i, f"day{d}.csv", landed(d), t, s, cpu, "50", "100", "0.01", "100", "200", "0") for i, (d, t, s, cpu) in enumerate(rows)]


def anew(raw):
    return {x.line_id: x for x in feature_rows(clean_readings(raw)).select(*FEATURE_TABLE_COLUMNS).collect()}


def test_readings_without_labels_are_cleaned(spark, tmp_path):
    good = [x[:11] for x in landed_rows() if x[3] != "not-a-time" and x[4] and 0 <= int(x[5]) <= 100]
    spark.createDataFrame(good, RAW.rsplit(",", 1)[0]).dropDuplicates(["timestamp", "server_id"]).write.parquet(f"{tmp_path}/metric_readings.parquet")
    result = clean_metrics_strict(spark, str(tmp_path)).first()
    assert result.valid and result.cleaned_rows == result.rows > 0


def test_stream_without_an_accepted_request(spark, sf0001, tmp_path):
    requests = spark.read.parquet(f"{sf0001}/detect_requests.parquet").selectExpr("* except (server_id)", "' ' as server_id")
    requests.select(*spark.read.parquet(f"{sf0001}/detect_requests.parquet").columns).write.parquet(f"{tmp_path}/detect_requests.parquet")
    found = stream_detect(spark, str(tmp_path))
    assert found.count() == requests.count() and found.filter("accepted").isEmpty()
