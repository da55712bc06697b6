"""Requests whose prediction never reached the log. Requests and log lines are made up for the test."""

import datetime as dt
import json

from metricwatch.plans.recovery import missing_requests
from metricwatch.schema import BASE_METRICS

AT = dt.datetime(2026, 1, 20, 12, tzinfo=dt.timezone.utc)


def call(request_id, status, message="request_completed", path="/detect"):
    fields = {"timestamp": "2026-01-20T12:00:00+00:00", "message": message, "request_id": request_id, "method": "POST", "path": path}
    return (json.dumps(fields | ({"status_code": status} if status else {})),)


def test_only_requests_without_a_logged_prediction_are_found(spark):
    metrics = ", ".join(f"{m} double" for m in BASE_METRICS)
    body = lambda cpu: (cpu, 50.0, 10.0, 0.0, 100.0, 200.0)
    requests = [
        ("logged", AT, "web", *body(1.0)),
        ("old", AT, "web", *body(2.0)),  # logged before rows had request ids
        ("failed", AT + dt.timedelta(minutes=1), "web", *body(3.0)),
        ("failed", AT, "web", *body(3.0)),  # the same request, earlier
        ("failed", AT, "web", *body(3.5)),  # the id again with other values
        ("crashed", AT, "web", *body(4.0)),
        ("refused", AT, "web", *body(5.0)),
        ("silent", AT, "WEB", *body(2.0)),  # another server than "web", no line in the API log
        (None, AT, "web", *body(6.0)),
        ("invalid", AT, "web", *body(101.0)),
    ]
    log = [("logged", "elsewhere", *body(9.0)), (None, "web", *body(2.0)), ("", "web", *body(7.0)), ("other", "web", *body(3.0))]
    lines = [
        call("failed", 200), call("failed", 503), call("crashed", None, "request_failed"), call("refused", 401),
        call("silent", 500, path="/explain"), call(None, 500), ('{"request_id": "silent", "status',),
    ]
    found = missing_requests(
        spark.createDataFrame(requests, f"request_id string, received_at timestamp, server_id string, {metrics}"),
        spark.createDataFrame(log, f"request_id string, server_id string, {metrics}"),
        spark.createDataFrame(lines, "line string"),
    ).collect()
    got = {(x.request_id, x.cpu_usage): (x.received_at.astimezone(dt.timezone.utc), x.api_failed) for x in found}
    assert len(found) == 5
    assert got == {("failed", 3.0): (AT, True), ("failed", 3.5): (AT, True), ("crashed", 4.0): (AT, True), ("silent", 2.0): (AT, False), (None, 6.0): (AT, False)}
