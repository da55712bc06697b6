"""Drift on a schedule and per day, against the plain drift jobs run on each slice."""

import pytest
from pyspark.sql import functions as F

from metricwatch.operators.drift import numeric_psi, unpivot_features
from metricwatch.plans import drift, schedule
from metricwatch.plans.drift import production_drift_frame
from metricwatch.schema import BASE_METRICS


def test_scheduled_checks_equal_production_drift_on_each_prefix(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/prediction_log.parquet")
    refs = spark.read.parquet(f"{sf0001}/reference_features.parquet")
    got = schedule.scheduled_drift_check(spark, sf0001).orderBy("checked_at").collect()
    assert [r["checked_at"] for r in got] == sorted({r["checked_at"] for r in got})
    for i in [0, 2, len(got) // 3, len(got) // 2, len(got) - 1]:
        row = got[i]
        prefix = log.filter(F.col("timestamp") < F.lit(row["checked_at"]))
        if prefix.count() < 2:
            assert row["status"] == "skipped" and not row["drift_detected"]
            continue
        want = production_drift_frame(prefix, refs.filter(F.col("model_version") == row["model_version"])).first()
        assert row["status"] == "completed"
        assert row["drift_detected"] == want["drift_detected"]
        assert row["max_drift_score"] == pytest.approx(want["max_drift_score"], abs=1e-6)


def test_daily_drift_equals_numeric_psi_of_each_day(spark, sf0001):
    got = {(r["date"], r["feature"]): r["psi"] for r in drift.daily_feature_drift(spark, sf0001).collect()}
    log = spark.read.parquet(f"{sf0001}/prediction_log.parquet").withColumn("date", F.to_date("timestamp"))
    ref = unpivot_features(spark.read.parquet(f"{sf0001}/reference_features.parquet").filter("model_version = 'v1'"), BASE_METRICS)
    days = sorted(r["date"] for r in log.select("date").distinct().collect())
    for day in [days[0], days[len(days) // 2], days[-1]]:
        cur = unpivot_features(log.filter(F.col("date") == day), BASE_METRICS)
        for r in numeric_psi(ref, cur, ["feature"]).collect():
            assert got[(day, r["feature"])] == pytest.approx(r["psi"], abs=1e-6)
