"""Several forests judged on one table. Readings, labels and alarms are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from metricwatch.operators.features import point_feature_columns
from metricwatch.plans import comparison
from metricwatch.plans import forests as forests_module
from metricwatch.plans.forests import score_rows, train_forest
from metricwatch.plans.predictions import log_feature_frame
from metricwatch.schema import BASE_METRICS, LABEL


@pytest.fixture(scope="module")
def labelled(spark):
    r = random.Random(5)
    rows = []
    for i in range(400):
        odd = i % 10 == 0
        load = r.uniform(90, 100) if odd else r.uniform(10, 50)
        rows.append((i, 1 if odd else 0, load, load, r.uniform(50, 80), 0.4 if odd else 0.01, 10 * load, None if i == 7 else 12 * load))
    schema = f"line_id long, {LABEL} int, " + ", ".join(f"{m} double" for m in BASE_METRICS)
    return point_feature_columns(spark.createDataFrame(rows, schema))


@pytest.fixture(scope="module")
def forests(labelled):
    """One forest that has seen all rows and one that knows a few normal ones only."""
    out = {"whole": train_forest(labelled, 0.1, n_trees=20), "narrow": train_forest(labelled.filter(f"line_id < 60 and {LABEL} = 0"), 0.3, n_trees=20)}
    for version, forest in out.items():
        forest.version = version
    return out


def test_one_pass_equals_scoring_by_each_forest(labelled, forests, monkeypatch):
    want = {
        (v, x.line_id): x.prediction == "anomaly" for v, forest in forests.items() for x in score_rows(labelled, forest, ["line_id"]).collect()
    }
    for per_pass in (32, 1):
        monkeypatch.setattr(forests_module, "FORESTS_PER_PASS", per_pass)
        got = forests_module.flagged_by(labelled, forests, ["line_id"]).collect()
        assert len(got) == 800 and {(x.model_version, x.line_id): x.flagged for x in got} == want


def test_each_row_is_scored_by_its_own_version(labelled, forests):
    version = F.when(F.col("line_id") % 3 == 0, "whole").when(F.col("line_id") % 3 == 1, "narrow")
    rows = labelled.withColumn("v", version)
    got = forests_module.scored_by_own_version(rows, forests, "v", ["line_id"]).collect()
    want = [x for v, forest in forests.items() for x in score_rows(rows.filter(F.col("v") == v), forest, ["line_id"]).collect()]
    assert len(got) == 267 and sorted(got) == sorted(want)


def test_versions_are_compared_on_equal_terms(labelled, forests):
    judged = {x.model_version: x for x in comparison.compare_forests(labelled, forests, "narrow").collect()}
    assert {(x.rows, x.positives) for x in judged.values()} == {(400, 40)}
    assert judged["whole"].f1_score > judged["narrow"].f1_score
    assert judged["narrow"].in_production and not judged["narrow"].passed
    assert judged["whole"].passed == (judged["whole"].recall >= 0.75 and judged["whole"].false_positive_rate <= 0.1)
    for production in (None, "absent"):
        assert all(x.passed and not x.in_production for x in comparison.compare_forests(labelled, forests, production).collect())


def test_replay_counts_alarms_both_ways(spark, labelled, forests):
    at = dt.datetime(2026, 3, 4, 23, 30, tzinfo=dt.timezone.utc)
    log = labelled.select(
        "line_id", *BASE_METRICS, (F.lit(at) + F.make_dt_interval(mins=F.col("line_id").cast("int"))).alias("timestamp"),
        F.when(F.col("line_id") % 20 == 0, " Anomaly ").when(F.col("line_id") != 3, "normal").alias("prediction"),
        F.when(F.col("line_id") % 2 == 0, "v1").alias("model_version"),
    )
    alarms = {x.line_id for x in score_rows(labelled, forests["whole"], ["line_id"]).collect() if x.prediction == "anomaly"}
    want = {}
    for i in range(400):
        counts = want.setdefault((dt.date(2026, 3, 4 if i < 30 else 5), None if i % 2 else "v1"), [0] * 5)
        logged, found = i % 20 == 0, i in alarms
        for k, hit in enumerate([True, logged, found, found and not logged, logged and not found]):
            counts[k] += hit
    assert {(x.date, x.model_version): list(x[2:]) for x in comparison.replay(log, forests["whole"]).collect()} == want


def test_each_cutoff_equals_a_count_of_its_rows(spark):
    r = random.Random(2)
    rows = [(s, round(r.uniform(-1, 0), 1), r.choice([0, 0, 1])) for s in ("rule", "forest") for _ in range(60)]
    curve = comparison.threshold_curve(spark.createDataFrame(rows, f"scorer string, anomaly_score double, {LABEL} int")).collect()
    assert len(curve) == len({x[:2] for x in rows})
    for x in curve:
        own = [(score <= x.cutoff, label == 1) for scorer, score, label in rows if scorer == x.scorer]
        tp, fp, fn, tn = (own.count(k) for k in ((True, True), (True, False), (False, True), (False, False)))
        assert (x.alarms, x.tp) == (tp + fp, tp)
        assert (x.precision, x.recall) == (round(tp / (tp + fp), 6), round(tp / (tp + fn), 6))
        assert x.false_positive_rate == round(fp / (fp + tn), 6)
        assert x.passes_gate == (x.recall >= 0.75 and x.false_positive_rate <= 0.1)


def test_serving_skew_equals_scoring_both_ways(labelled, forests):
    log = labelled.select(
        F.col("line_id").alias("log_id"), F.timestamp_seconds("line_id").alias("timestamp"), *BASE_METRICS,
        F.when(F.col("line_id") == 399, "single").otherwise(F.concat(F.lit("s"), F.col("line_id") % 3)).alias("server_id"),
    )
    decisions = []
    for rows in (point_feature_columns(log), log_feature_frame(log)):
        decisions.append({x.log_id: x.prediction == "anomaly" for x in score_rows(rows, forests["whole"], ["log_id"]).collect()})
    server = {x.log_id: x.server_id for x in log.collect()}
    for x in comparison.serving_skew(log, forests["whole"]).collect():
        served, history = ([d[i] for i in server if server[i] == x.server_id] for d in decisions)
        assert (x.rows, x.served_anomalies, x.history_anomalies) == (len(served), sum(served), sum(history))
        assert x.flipped == sum(a != b for a, b in zip(served, history))
        assert (x.max_score_change == 0) == (x.server_id == "single")
