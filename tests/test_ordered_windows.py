"""Skew-safe ordered operators agree with a plain single-task computation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from metricwatch.operators import quantiles as Q
from metricwatch.operators.features import with_rolling_means
from metricwatch.operators.sequence import forward_fill, with_global_index, with_key_index, with_time_buckets
from metricwatch.plans.predictions import rolling_anomaly_rate_frame


def _readings(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    keys = np.where(rng.random(n) < 0.6, "hot", rng.choice(["a", "b", "c"], n))
    ts = pd.Timestamp("2026-01-01") + pd.to_timedelta(rng.integers(0, 3 * 86400, n), unit="s")
    ts = ts.to_pydatetime()
    ts[5] = ts[6]  # equal times, ordered by id
    rows = [(int(i), ts[i], str(keys[i]), float(rng.normal())) for i in range(n)]
    return spark.createDataFrame(rows, "id long, ts timestamp, k string, x double"), pd.DataFrame(rows, columns=["id", "ts", "k", "x"])


def test_rolling_means_with_many_buckets(spark):
    df, pdf = _readings(spark)
    got = with_rolling_means(df, ["ts", "id"], key="k", metrics=["x"], target_rows=7).select("id", "x_roll_mean_3").toPandas()
    pdf = pdf.sort_values(["ts", "id"])
    pdf["want"] = pdf.groupby("k")["x"].transform(lambda s: s.rolling(3, min_periods=1).mean())
    merged = pdf.merge(got, on="id")
    assert len(merged) == len(pdf)
    assert np.allclose(merged["want"], merged["x_roll_mean_3"], rtol=0, atol=1e-12)


def test_forward_fill_and_key_index(spark):
    df, pdf = _readings(spark)
    df = df.withColumn("v", F.when(F.col("x") > 0.8, F.col("id")))
    b = with_time_buckets(df, ["k"], "ts", target_rows=5)
    got = forward_fill(b, ["k"], ["ts", "id"], "v", "ff").select("id", "ff").toPandas()
    idx = with_key_index(df, ["k"], ["ts", "id"], "pos", target_rows=9).select("id", "pos").toPandas()
    pdf = pdf.sort_values(["ts", "id"])
    pdf["v"] = np.where(pdf["x"] > 0.8, pdf["id"], np.nan)
    pdf["want"] = pdf.groupby("k")["v"].ffill()
    pdf["pos_want"] = pdf.groupby("k").cumcount() + 1
    m = pdf.merge(got, on="id").merge(idx, on="id")
    assert ((m["want"].isna() & m["ff"].isna()) | (m["want"] == m["ff"])).all()
    assert (m["pos_want"] == m["pos"]).all()


def test_forward_fill_carries_values_of_cut_keys_only(spark):
    df, _ = _readings(spark)  # one long key and three short ones
    bucketed = with_time_buckets(df.withColumn("v", F.when(F.col("x") > 0.8, F.col("id"))), ["k"], "ts", target_rows=100)
    filled = forward_fill(bucketed, ["k"], ["ts", "id"], "v", "ff")
    plan = filled._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan
    last = {r["k"]: r["ff"] for r in filled.groupBy("k").agg(F.max_by("ff", F.struct("ts", "id")).alias("ff")).collect()}
    want = df.filter("x > 0.8").groupBy("k").agg(F.max_by("id", F.struct("ts", "id")).alias("id")).collect()
    assert {k: v for k, v in last.items() if v is not None} == {r["k"]: r["id"] for r in want}


def test_a_stray_time_leaves_buckets_even(spark):
    # one reading a second, and one dated far in the future
    times = F.when(F.col("id") == 4999, F.lit("9999-01-01").cast("timestamp")).otherwise(F.timestamp_seconds(F.col("id") + 10**9))
    df = spark.range(5000).select("id", F.lit("s").alias("k"), times.alias("ts"), (F.col("id") % 7).cast("double").alias("x"))
    sizes = [r["count"] for r in with_time_buckets(df, ["k"], "ts", target_rows=250).groupBy("_bucket").count().collect()]
    assert len(sizes) == 20 and max(sizes) < 300
    assert "_bucket" not in with_time_buckets(df, ["k"], "ts", target_rows=5000).columns
    split, whole = (with_rolling_means(df, ["ts", "id"], key="k", metrics=["x"], target_rows=n).select("id", "x_roll_mean_3") for n in (250, 5000))
    assert split.exceptAll(whole).isEmpty() and whole.count() == 5000


def test_global_index_and_rolling_rate(spark):
    rows = [(i * 3 + 1, "anomaly" if (i * 7) % 5 == 0 else "normal") for i in range(250)]
    rows.append((10_000, " ANOMALY "))
    log = spark.createDataFrame(rows, "log_id long, prediction string")
    idx = {r["log_id"]: r["_i"] for r in with_global_index(log, ["log_id"], "_i").collect()}
    assert sorted(idx.values()) == list(range(1, len(rows) + 1))
    got = {r["log_id"]: r["anomaly_rate"] for r in rolling_anomaly_rate_frame(log).collect()}
    flags = [1 if p.strip().lower() == "anomaly" else 0 for _, p in sorted(rows)]
    ids = [i for i, _ in sorted(rows)]
    for i in (0, 98, 99, 100, 101, len(rows) - 1):
        window = flags[max(0, i - 99): i + 1]
        assert got[ids[i]] == pytest.approx(sum(window) / len(window), abs=1e-12)


def test_exact_quantiles_both_paths(spark, monkeypatch):
    rng = np.random.default_rng(1)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 3000), np.round(rng.normal(size=3000), 2))]
    rows += [(3, 5.0)] * 500 + [(3, 4.0)] + [(4, 1.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = Q.decile_grid()
    direct = {(r.g, r._p): r.quantile for r in Q.grouped_quantiles(df, ["g"], "v", probs).collect()}
    monkeypatch.setattr(Q, "EXACT_GROUP_ROWS", 40)
    monkeypatch.setattr(Q, "SPLIT_POINTS", 8)
    selected = {(r.g, r._p): r.quantile for r in Q.grouped_quantiles(df, ["g"], "v", probs).collect()}
    for g in range(5):
        want = np.quantile(np.array([v for gg, v in rows if gg == g]), probs)
        for i in range(len(probs)):
            assert direct[(g, i)] == pytest.approx(want[i], abs=1e-12)
            assert selected[(g, i)] == pytest.approx(want[i], abs=1e-12)


def test_large_groups_are_read_a_few_times_only(spark, monkeypatch):
    df = spark.range(0, 5000, 1, 4).selectExpr("id % 2 as g", "cast(id * 7919 % 5000 as double) as v")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    monkeypatch.setattr(Q, "EXACT_GROUP_ROWS", 40)
    monkeypatch.setattr(Q, "SPLIT_POINTS", 100)
    medians = {r["g"]: r["median"] for r in Q.grouped_medians(df.mapInPandas(counted, df.schema), ["g"], "v").collect()}
    assert medians == {g: np.median([i * 7919 % 5000 for i in range(g, 5000, 2)]) for g in (0, 1)}
    assert read.value <= 3 * 5000


def test_quantiles_are_exact_where_the_sketch_misses(spark, monkeypatch):
    df = spark.range(1000).selectExpr("cast(null as int) as g", "cast(id as double) as v")
    monkeypatch.setattr(Q, "EXACT_GROUP_ROWS", 40)
    monkeypatch.setattr(Q, "SPLIT_POINTS", 8)
    monkeypatch.setattr(Q.F, "percentile_approx", lambda column, shares, accuracy: F.array(*[F.min(column) for _ in shares]))
    found = {r["_p"]: r["quantile"] for r in Q.grouped_quantiles(df, ["g"], "v", [0.9, 0.0, 0.5]).collect()}
    assert found == pytest.approx({0: 899.1, 1: 0.0, 2: 499.5})


def test_even_median(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 4.0), (1, 10.0)], "g int, v double")
    assert Q.grouped_medians(df, ["g"], "v").first()["median"] == 3.0
