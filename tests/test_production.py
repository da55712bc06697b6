"""Quality in production and the merged log, on small made-up tables, against plain Python."""

import datetime as dt
import random

import pytest

from metricwatch.operators.asof import asof_join
from metricwatch.plans import production
from metricwatch.schema import LOG_COLUMNS

START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("target_rows", [200_000, 25])
def test_asof_join_equals_search(spark, target_rows):
    r = random.Random(2)
    at = lambda: START + dt.timedelta(seconds=60 * r.randint(0, 400))
    server = lambda: r.choice(["hot", "hot", "hot", "a", "b", "A", None])
    left = [(i, server(), at()) for i in range(400)] + [(900, "only here", START)]
    right = [(i, server(), at(), r.choice([0, 1, None])) for i in range(300)]
    left += [(901, "edge", START + dt.timedelta(seconds=300)), (902, "edge", START + dt.timedelta(seconds=300, microseconds=1))]
    right += [(500, "edge", START, 7)]
    got = asof_join(
        spark.createDataFrame(left, "id long, server string, at timestamp"),
        spark.createDataFrame(right, "line long, server string, at timestamp, label int"),
        "server", "at", "line", ["label"], 300, target_rows,
    )
    want = {}
    for i, s, t in left:
        near = [(u, line, label) for line, k, u, label in right if k is not None and k == s and u <= t]
        latest = max(near, key=lambda x: x[:2], default=None)
        want[i] = latest[2] if latest and t - latest[0] <= dt.timedelta(seconds=300) else None
    rows = got.collect()
    assert got.columns == ["id", "server", "at", "label"]
    assert len(rows) == len(left) and {x.id: x.label for x in rows} == want
    assert want[901] == 7 and want[902] is None


def log_row(seconds, request, score=-0.5, **other):
    values = dict(timestamp=START + dt.timedelta(seconds=seconds), request_id=request, server_id="s", prediction="anomaly", anomaly_score=score, risk_level="low", model_version="v1")
    values |= dict.fromkeys(LOG_COLUMNS[3:9], 1.0) | other
    return tuple(values[c] for c in LOG_COLUMNS)


def test_merged_log_keeps_each_content_once(spark):
    types = {"timestamp": "timestamp", "anomaly_score": "double"} | dict.fromkeys(LOG_COLUMNS[3:9], "double")
    columns = ", ".join(f"{c} {types.get(c, 'string')}" for c in LOG_COLUMNS)
    database = [(5, *log_row(0, "r1")), (3, *log_row(0, "r1")), (6, *log_row(1, None)), (7, *log_row(2, "r2", cpu_usage=None))]
    file = [
        (1, *log_row(0, "r1")),  # in the database too
        (2, *log_row(1, "")),  # an empty request id is an absent one
        (3, *log_row(2, "r2", cpu_usage=None)),
        (4, *log_row(2, "r2", -0.25)),  # same request, other content
        (9, *log_row(3, "r3")),
        (8, *log_row(3, "r3")),
        (10, *log_row(3, "r3", server_id="S")),
    ]
    got = production.reconcile_logs(spark.createDataFrame(database, f"log_id long, {columns}"), spark.createDataFrame(file, f"line_no long, {columns}"))
    rows = got.collect()
    assert {(x.backend, x.source_id) for x in rows} == {("database", 3), ("database", 6), ("database", 7), ("file", 4), ("file", 8), ("file", 10)}
    assert len(rows) == 6 and all(x.request_id != "" for x in rows)


def test_merged_log_is_complete(spark, sf0001, tmp_path):
    merged = production.merge_prediction_logs(spark, sf0001, str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/prediction_log")
    assert written.count() == merged.count() and set(written.columns) == {*LOG_COLUMNS, "date"}
    content = spark.read.parquet(f"{sf0001}/prediction_log.parquet").select(*LOG_COLUMNS[2:])
    assert content.exceptAll(content.limit(0)).distinct().join(merged.select(*LOG_COLUMNS[2:]).distinct(), LOG_COLUMNS[2:9], "left_anti").isEmpty()
