"""Regression tests for the cell-parsing rules and the rule-based scorer."""

import pytest
from pyspark.sql import functions as F

from metricwatch.functions.parsing import is_missing, is_numeric_text, metric_value, reading_time


def test_missing_tokens_and_numbers(spark):
    cells = ["NA", " n/a ", "null", "None", "nan", "", None, "12.5", "1e-3", "-inf", "inf", "1d", "12,5", "err", "1f"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    rows = df.select("c", is_missing("c").alias("m"), is_numeric_text("c").alias("n"), metric_value("c").alias("v")).collect()
    got = {r["c"]: (r["m"], bool(r["n"]), r["v"]) for r in rows}
    for token in ["NA", " n/a ", "null", "None", "nan", ""]:
        assert got[token][0] is True
    assert got[None][0] is True
    assert got["12.5"] == (False, True, 12.5)
    assert got["1e-3"][2] == 0.001
    assert got["-inf"][2] == float("-inf") and got["inf"][2] == float("inf")
    # Spark would cast "1d" and "1f" to 1.0; the rule rejects them, as does "12,5"
    for bad in ["1d", "12,5", "err", "1f"]:
        assert got[bad][1] is False and got[bad][2] is None


def test_reading_time_formats(spark):
    cells = ["2026-01-02T03:04:05Z", "2026-01-02 03:04:05", "2026-02-30 10:00:00", "not-a-time", "2026", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = {r["c"]: r["t"] for r in df.select("c", reading_time("c").alias("t")).collect()}
    assert got["2026-01-02T03:04:05Z"] is not None
    assert got["2026-01-02T03:04:05Z"] == got["2026-01-02 03:04:05"]
    assert got["2026-02-30 10:00:00"] is None
    assert got["not-a-time"] is None and got["2026"] is None
