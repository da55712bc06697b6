"""Streams over tables stored as folders, with more files arriving between two runs, against the batch jobs."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from metricwatch.operators.alerting import ALERT_RULES
from metricwatch.plans.predictions import rolling_anomaly_rate
from metricwatch.plans.requests import score_requests
from metricwatch.streaming.alerts import stream_alerts
from metricwatch.streaming.anomaly_rate import stream_anomaly_rate
from metricwatch.streaming.detect import stream_detect


def grow_twice(spark, source, name, first, folder, stream):
    """Run the stream on the rows matching ``first``, then on the rest as a new file, then on nothing new."""
    rows = spark.read.parquet(f"{source}/{name}.parquet")
    early = F.coalesce(F.expr(first), F.lit(False))
    rows.filter(early).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    stream(spark, str(folder))
    rows.filter(~early).repartition(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    stream(spark, str(folder))
    return stream(spark, str(folder))


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_anomaly_rate_goes_on_where_it_stopped(spark, sf0001, tmp_path):
    middle = spark.read.parquet(f"{sf0001}/prediction_log.parquet").agg(F.expr("percentile(log_id, 0.5)")).first()[0]
    got = grow_twice(spark, sf0001, "prediction_log", f"log_id <= {middle}", tmp_path, stream_anomaly_rate)
    want = {r.log_id: r.anomaly_rate for r in rolling_anomaly_rate(spark, sf0001).collect()}
    rows = got.collect()
    assert len(rows) == len(want)
    assert all(r.anomaly_rate == pytest.approx(want[r.log_id]) for r in rows)


def test_detection_output_is_kept_and_not_doubled(spark, sf0001, tmp_path):
    got = grow_twice(spark, sf0001, "detect_requests", "received_at < '2026-02-01'", tmp_path, stream_detect)
    assert got.count() == spark.read.parquet(f"{sf0001}/detect_requests.parquet").count()
    assert got.columns == score_requests(spark, sf0001).columns


def test_alert_transitions_include_the_last_whole_minute(spark, tmp_path):
    # Made-up gauge: above its limit until the rule fires, normal in the very last sample.
    hold = next(r.hold_minutes for r in ALERT_RULES if r.name == "HighAnomalyRate")
    start = datetime(2026, 1, 5, tzinfo=timezone.utc)
    minute = lambda i: start + timedelta(minutes=i)
    rows = [(minute(i), "a:1", "prediction_anomaly_rate", "", 0.5 if i <= hold else 0.0) for i in range(hold + 2)]
    schema = "scraped_at timestamp, instance string, metric string, labels string, value double"
    for part in (rows[:-1], rows[-1:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/metric_samples.parquet")
        got = stream_alerts(spark, str(tmp_path)).collect()
    found = {(r.alertname, r.instance, r.at.astimezone(timezone.utc), r.state) for r in got}
    assert len(got) == 3
    assert found == {("HighAnomalyRate", "a:1", minute(i), s) for i, s in ((0, "pending"), (hold, "firing"), (hold + 1, "resolved"))}
