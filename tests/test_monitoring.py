"""Small scenarios for evaluation, parity, drift, registry, alerts and log parsing."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricwatch.operators import registry
from metricwatch.operators.alerting import condition_islands, firing_episodes, rules_table, transitions
from metricwatch.operators.drift import categorical_psi, decile_edges, numeric_psi, numeric_psi_by_reference
from metricwatch.plans.drift import prediction_drift_frame
from metricwatch.plans.metrics import confusion_metrics
from metricwatch.sources.csv_log import line_kinds, parse_log_lines
from metricwatch.sources.webhooks import alert_elements


def test_confusion_metrics_of_unequal_counts(spark):
    cases = {(1, 1): 6, (0, 1): 2, (1, 0): 4, (0, 0): 13, (None, 1): 3}  # (label, flagged): rows; unlabelled rows don't count
    df = spark.createDataFrame([case for case, n in cases.items() for _ in range(n)], "label int, flagged int")
    row = confusion_metrics(df.groupBy(), F.col("label") == 1, F.col("flagged") == 1).first()
    assert (row["tp"], row["fp"], row["fn"], row["tn"]) == (6, 2, 4, 13)
    # 6/8, 6/10, 12/18, 2/15 and 8/25
    assert (row["precision"], row["recall"], row["f1_score"], row["false_positive_rate"], row["anomaly_rate"]) == (0.75, 0.6, 0.666667, 0.133333, 0.32)


def _psi(ref, cur):
    ref, cur = np.round(np.asarray(ref, float), 9), np.round(np.asarray(cur, float), 9)
    edges = np.unique(np.round(np.quantile(ref, np.linspace(0, 1, 11)), 9))
    if len(edges) < 3:
        return 0.0
    edges[0], edges[-1] = -np.inf, np.inf
    r = np.histogram(ref, edges)[0] / len(ref) + 1e-6
    c = np.histogram(cur, edges)[0] / len(cur) + 1e-6
    return round(float(np.sum((c - r) * np.log(c / r))), 6)


def test_numeric_psi_matches_brute_force(spark):
    ref = [30.0 + i for i in range(24)]
    cur = [80.0 + i for i in range(12)] + [41.0, 50.0]  # values on edges go up
    rows = [("g", "ref", v) for v in ref] + [("g", "cur", v) for v in cur]
    rows += [("const", "ref", 1.0)] * 5 + [("const", "cur", 2.0)]
    df = spark.createDataFrame(rows, "g string, side string, value double")
    got = {r["g"]: r["psi"] for r in numeric_psi(df.filter("side = 'ref'"), df.filter("side = 'cur'"), ["g"]).collect()}
    assert got["g"] == pytest.approx(_psi(ref, cur), abs=1e-6)
    assert got["const"] == 0.0


def test_numeric_psi_counts_bins_only_the_current_side_fills(spark):
    # four reference values leave most decile bins empty; the current values land in them
    ref = [0.0026, 0.0053, 0.0124, 0.0188]
    cur = [0.0048, 0.0042, 0.0246, 0.0146]
    rows = [("g", "ref", v) for v in ref] + [("g", "cur", v) for v in cur]
    df = spark.createDataFrame(rows, "g string, side string, value double")
    got = numeric_psi(df.filter("side = 'ref'"), df.filter("side = 'cur'"), ["g"]).first()["psi"]
    assert got == pytest.approx(_psi(ref, cur), abs=1e-6)


def test_approximate_deciles_interpolate_like_exact_ones(spark):
    rng = np.random.default_rng(8)
    rows = [("wide", float(v)) for v in rng.exponential(5, 997)] + [("gaps", float(v)) for v in [0, 0, 0, 1, 50, 51, 900]] + [("one", 3.0)]
    df = spark.createDataFrame(rows, "g string, _v double")
    exact, sketched = ({r["g"]: r["_edges"] for r in decile_edges(df, ["g"], approximate=a).collect()} for a in (False, True))
    assert sorted(exact) == ["gaps", "one", "wide"]
    for g in exact:
        assert sketched[g] == pytest.approx(exact[g], abs=1e-8)


def test_output_drift_between_halves(spark):
    # anomalies go from 1 of 7 to 5 of 7, so the index is (4/7) ln 5 + (4/7) ln 3
    classes = "nnnannn" + "aanaana"
    rows = [(3 * i, i, "anomaly" if c == "a" else "normal", -0.45 if c == "a" else 0.25) for i, c in enumerate(classes)]
    log = spark.createDataFrame(rows, "log_id long, minute int, prediction string, anomaly_score double").select(
        "log_id", "prediction", "anomaly_score", F.timestamp_seconds(F.col("minute") * 60).alias("timestamp")
    )
    row = prediction_drift_frame(log).first()
    assert row["class_psi"] == pytest.approx(4 / 7 * np.log(15), abs=1e-4)
    assert row["score_shift"] == pytest.approx(0.4, abs=1e-6)
    assert row["drift"] and row["baseline_rows"] == 7 and row["current_rows"] == 7


def test_categorical_psi_one_side_category(spark):
    df = spark.createDataFrame([("b", "x"), ("b", "x"), ("c", "x"), ("c", "y")], "half string, p string")
    psi = categorical_psi(df, "half", "p", "b", "c").first()
    r = np.array([1.0, 0.0]) + 1e-6
    c = np.array([0.5, 0.5]) + 1e-6
    assert psi["psi"] == pytest.approx(round(float(np.sum((c - r) * np.log(c / r))), 6)) and psi["categories"] == 2


EVENTS = "event_seq long, event_time timestamp, version string, stage string, metrics struct<precision:double, recall:double, f1_score:double, false_positive_rate:double>"


def test_gate_refuses_equal_f1_and_rollback(spark):
    m = (0.9, 0.9, 0.9, 0.05)
    events = spark.createDataFrame(
        [
            (1, None, "v1", "Candidate", m),
            (2, None, "v1", "Production", None),
            (3, None, "v2", "Candidate", m),
            (4, None, "v3", "Candidate", (0.9, 0.7, 0.95, 0.05)),
            (5, None, "v4", "Candidate", (0.9, 0.75, 0.95, 0.1)),
            (6, None, "v4", "Production", None),
            (7, None, "v1", "Production", None),
        ],
        EVENTS,
    )
    gate = {r["version"]: (r["incumbent"], r["passed"]) for r in registry.promotion_gate(events).collect()}
    assert gate == {"v1": (None, True), "v2": ("v1", False), "v3": ("v1", False), "v4": ("v1", True)}
    state = {r["event_seq"]: (r["production_version"], r["archived_version"]) for r in registry.registry_state(events).collect()}
    assert state[1] == (None, None) and state[2] == ("v1", None) and state[6] == ("v4", "v1") and state[7] == ("v1", "v4")


def test_alert_fires_after_hold_and_resolves(spark):
    minutes = [(f"2026-01-01 00:{m:02d}:00", m in range(2, 9)) for m in range(12)]
    ev = spark.createDataFrame(minutes, "t string, active boolean").select(
        F.lit("PredictionApiErrorRateHigh").alias("alertname"), F.lit("i").alias("instance"), F.col("t").cast("timestamp").alias("at"), "active"
    )
    last = ev.groupBy("instance").agg(F.max("at").alias("_last"))
    ep = firing_episodes(condition_islands(ev), rules_table(spark), last).first()
    assert ep["started_at"].minute == 2 and ep["fired_at"].minute == 7 and ep["resolved_at"].minute == 9
    states = sorted((r["at"].minute, r["state"]) for r in transitions(firing_episodes(condition_islands(ev), rules_table(spark), last)).collect())
    assert states == [(2, "pending"), (7, "firing"), (9, "resolved")]
    # a run that clears one minute before its hold ends never fires
    short = ev.withColumn("active", F.minute("at").between(2, 5))
    ep2 = firing_episodes(condition_islands(short), rules_table(spark), last).first()
    assert ep2["fired_at"] is None


def test_firing_alerts_on_the_allow_list(spark):
    # made-up deliveries for the test: five alerts, one alert, and two that hold no list of alerts
    alert = lambda name, status: {"status": status, "labels": {"alertname": name} if name else {"team": "web"}}
    first = [alert("DiskFull", "firing"), alert("HighAnomalyRate", "firing"), alert(None, "firing"), alert("HighAnomalyRate", "resolved"), alert("DiskSlow", "firing")]
    deliveries = [json.dumps({"alerts": first}), json.dumps({"alerts": [alert("DiskSlow", "firing")]}), json.dumps({"alerts": {}}), "[1, 2"]
    df = spark.createDataFrame([(p,) for p in deliveries], "payload string").withColumn("received_at", F.lit("2026-02-03 04:05:06").cast("timestamp"))
    found = lambda allow: sorted((x.received, x.position, x.alertname, x.matched) for x in alert_elements(df, allow).filter("is_match").collect())
    assert found(["HighAnomalyRate", "DiskSlow"]) == [(1, 0, "DiskSlow", 1), (5, 1, "HighAnomalyRate", 2), (5, 4, "DiskSlow", 2)]
    assert [x[:2] for x in found([])] == [(1, 0), (5, 0), (5, 1), (5, 2), (5, 4)]


def test_csv_log_widths(spark):
    cur = "2026-01-01T00:00:00+00:00,rid,srv,1,2,3,0.1,4,5,normal,-0.1,low,heuristic"
    legacy = "2026-01-01T00:00:00+00:00,srv,1,2,3,0.1,4,5,normal,-0.1,low,heuristic"
    quoted = '2026-01-01T00:00:00+00:00,rid,"srv,eu",1,2,3,0.1,4,5,normal,-0.1,low,heuristic'
    lines = [
        (1, "timestamp,server_id,cpu_usage"),
        (2, cur),
        (3, legacy),
        (4, quoted),
        (5, "   "),
        (6, cur + ",extra"),
        (7, legacy.rsplit(",", 1)[0]),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    kinds = {r["line_no"]: (r["kind"], r["fields"]) for r in line_kinds(df).collect()}
    assert kinds == {1: ("header", 3), 2: ("current", 13), 3: ("legacy", 12), 4: ("current", 13), 5: ("blank", 0), 6: ("bad", 14), 7: ("bad", 11)}
    parsed = {r["line_no"]: r for r in parse_log_lines(df).collect()}
    assert sorted(parsed) == [2, 3, 4]
    assert parsed[3]["request_id"] == "" and parsed[4]["server_id"] == "srv,eu" and parsed[2]["anomaly_score"] == -0.1


def test_psi_against_several_references_equals_one_reference_at_a_time(spark):
    rng = np.random.default_rng(5)
    refs = [("a", "x", float(v)) for v in rng.normal(0, 1, 40).round(3)]
    refs += [("b", "x", float(v)) for v in rng.normal(1, 2, 25).round(3)]
    refs += [("c", "x", 7.0)] * 6  # a constant reference: too few edges, psi 0
    cur = [("x", float(v)) for v in rng.normal(0.5, 1.5, 30).round(3)] + [("x", 0.0)] * 4
    ref_df = spark.createDataFrame(refs, "version string, feature string, value double")
    cur_df = spark.createDataFrame(cur, "feature string, value double")
    got = {r["version"]: (r["psi"], r["bins"]) for r in numeric_psi_by_reference(ref_df, cur_df, ["feature"], ["version"]).collect()}
    for version in ["a", "b", "c"]:
        want = numeric_psi(ref_df.filter(f"version = '{version}'").drop("version"), cur_df, ["feature"]).first()
        assert got[version][0] == pytest.approx(want["psi"], abs=1e-9) and got[version][1] == want["bins"]


def test_psi_against_several_references_reads_the_current_side_once(spark):
    # made-up values: a reference without a version name, one of a single value, and cells that hold no number
    refs = [(None, "x", float(v)) for v in range(20)] + [("one", "x", 3.0), ("one", "x", float("nan")), ("empty", "x", None)]
    cur = [("x", float(v)) for v in range(5, 30)] + [("x", None), ("x", float("nan")), (None, 1.0)]
    ref_df = spark.createDataFrame(refs, "version string, feature string, value double")
    cur_df = spark.createDataFrame(cur, "feature string, value double")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    found = numeric_psi_by_reference(ref_df, cur_df.mapInPandas(counted, cur_df.schema), ["feature"], ["version"]).collect()
    assert {r["version"]: (r["psi"], r["bins"]) for r in found} == {None: (pytest.approx(_psi(range(20), range(5, 30)), abs=1e-6), 10), "one": (0.0, 0)}
    assert read.value == len(cur)
