"""Jobs that keep a report or a log: a later run replaces the one and continues the other. Requests are made up for the test."""

import datetime as dt

import pytest

from metricwatch.plans import drift
from metricwatch.plans.metrics import metric_quality_report
from metricwatch.plans.requests import score_requests
from metricwatch.sources.reports import current_table

REQUESTS = (
    "request_id string, received_at timestamp, server_id string, cpu_usage double, memory_usage double, request_count double, "
    "error_rate double, avg_latency_ms double, p95_latency_ms double"
)
AT = dt.datetime(2026, 1, 20, 23, 59, tzinfo=dt.timezone.utc)
LATER = AT + dt.timedelta(minutes=2)


def requests():
    """Each request with its expected reasons, score and risk, worked out by hand."""
    return [
        (("calm", AT, "web", 80.0, 85.0, 10.0, 0.0, 700.0, 1200.0), [], 0.0, "low"),
        (("calm", AT, "web", 80.0, 85.0, 10.0, 0.0, 700.0, 1200.0), [], 0.0, "low"),  # sent twice
        (("busy", AT, "web", 100.0, 100.0, 10.0, 0.0, 700.0, 1200.0), [], -0.4, "medium"),
        (("worst", LATER, "db", 100.0, 100.0, 10.0, 1.0, 1600.0, 2400.0), [], -1.0, "high"),
        (("nameless", AT, " ", 1.0, 1.0, 1.0, 0.0, 1.0, 2.0), ["missing_server_id"], None, None),
        (("broken", LATER, None, None, 101.0, -1.0, 0.0, 3.0, 2.0),
         ["missing_server_id", "missing_cpu_usage", "range_memory_usage", "range_request_count", "latency_order"], None, None),
    ]


def rows_of(spark, path):
    return sorted(x.request_id for x in spark.read.parquet(path).collect())


def test_scored_requests_reach_the_log_once(spark, tmp_path):
    cases, out = requests(), str(tmp_path / "out")
    for run, given in enumerate((cases[:3] + cases[4:5], cases, cases)):  # more requests arrive, then a run is repeated
        folder = str(tmp_path / f"run{run}")
        spark.createDataFrame([c[0] for c in given], REQUESTS).write.parquet(f"{folder}/detect_requests.parquet")
        got = score_requests(spark, folder, out_dir=out).collect()
        assert len(got) == len(given)
        for x in got:
            reasons, score, risk = next(c[1:] for c in given if c[0][0] == x.request_id)
            assert (x.accepted, x.reasons, x.anomaly_score, x.risk_level) == (not reasons, reasons, score, risk)
            assert x.prediction == {None: None, "low": "normal"}.get(risk, "anomaly")
        if run == 0:
            assert rows_of(spark, f"{out}/prediction_log") == ["busy", "calm", "calm"]
    assert rows_of(spark, f"{out}/prediction_log") == ["busy", "calm", "calm", "worst"]
    assert rows_of(spark, f"{out}/quarantine") == ["broken", "nameless"]


@pytest.mark.parametrize("job, name", [(metric_quality_report, "quality_report"), (drift.feature_drift, "drift_report")])
def test_a_new_report_replaces_the_last(spark, sf0001, tmp_path, job, name):
    for _ in range(2):
        report = job(spark, sf0001, out_dir=str(tmp_path))
    saved = current_table(spark, f"{tmp_path}/{name}", "json")
    assert saved.count() == report.count() > 0
    assert set(saved.columns) == set(report.columns)
