"""Drift from stored daily counts, against drift computed from the rows of each window. Log rows are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from metricwatch.operators.drift import reference_bins, unpivot_features
from metricwatch.plans import trailing_drift as job
from metricwatch.plans.drift import feature_drift_frame
from metricwatch.plans.predictions import log_feature_frame
from metricwatch.schema import FEATURES
from metricwatch.session import stage

START = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def log(spark):
    """Ten days of inserts; some rows are days late, one server is often silent, and one day has no rows."""
    r, rows = random.Random(3), []
    for day in range(1, 11):
        for _ in range(12):
            late = r.choice([0, 0, 0, 0, 1, 3])
            at = max(day - late, 1)
            at = 6 if at == 5 else at
            server = r.choice("aaaaabbbr")
            values = [float(r.randint(0, 20) + day) for _ in range(6)]
            rows.append((len(rows), START + dt.timedelta(days=at, minutes=r.randint(0, 1439)), server, *values))
    return stage(spark.createDataFrame(rows, job.SLIM_SCHEMA))


def bins_of(spark, *versions):
    r = random.Random(9)
    rows = [(v, *[float(r.randint(0, 40)) if f != FEATURES[2] else 1.0 for f in FEATURES]) for v in versions for _ in range(30)]
    reference = spark.createDataFrame(rows, "model_version string, " + ", ".join(f"{f} double" for f in FEATURES))
    return reference, stage(reference_bins(unpivot_features(reference, FEATURES, ["model_version"]), ["model_version"]))


def content(spark, folder):
    return {tuple(x) for x in job.stored_counts(spark, folder).collect()}


def test_counts_are_the_same_however_the_log_arrives(spark, log, tmp_path):
    _, bins = bins_of(spark, "v1", "v2")
    early = bins.filter("model_version = 'v1'")
    job.update_counts(log, bins, f"{tmp_path}/once")
    want = content(spark, f"{tmp_path}/once")
    parts = f"{tmp_path}/parts"
    for rows, known in ((70, early), (84, early), (85, bins), (120, bins)):  # the second version appears later
        if rows == 84:
            job.update_counts(log.filter(F.col("log_id") < rows), known, parts, commit=False)
        job.update_counts(log.filter(F.col("log_id") < rows), known, parts)
    assert content(spark, parts) == want
    job.update_counts(log, bins, parts)  # nothing new: no further run
    assert job._commits(spark, parts).agg(F.max("number")).first()[0] == 4
    changed = spark.read.parquet(f"{parts}/counts").groupBy("run").agg(F.count_distinct("date").alias("n"))
    assert min(x.n for x in changed.collect()) < 9  # only days that new rows touch are changed

    job.update_counts(log.filter("log_id != 3"), bins, parts)  # an old row has gone: all is counted anew
    assert sum(x[3] for x in content(spark, parts) if x[1] == job.ROWS) == 119


def test_windows_equal_drift_of_their_rows(spark, log, tmp_path):
    reference, bins = bins_of(spark, "v1")
    job.update_counts(log, bins, str(tmp_path))
    result = job.trailing_drift(job.stored_counts(spark, str(tmp_path)), bins, reference.select("model_version").distinct(), [3, 28]).collect()
    dates = sorted({x.date for x in result})
    assert len(dates) == 10 and len(result) == 10 * 2 * 14
    features = stage(log_feature_frame(log).withColumn("date", F.to_date("timestamp")))
    for date, days in ((dates[0], 3), (dates[4], 3), (dates[-1], 28)):
        rows = features.filter((F.col("date") <= F.lit(date)) & (F.col("date") > F.lit(date - dt.timedelta(days=days))))
        want = {x.feature: (x.psi, x.drifted) for x in feature_drift_frame(reference, rows).collect()}
        got = [x for x in result if (x.date, x.days) == (date, days)]
        assert {x.rows for x in got} == {rows.count()}
        assert {x.feature: x.drifted for x in got} == {f: drifted for f, (_, drifted) in want.items()}
        assert [x.psi for x in got] == pytest.approx([want[x.feature][0] for x in got], abs=2e-6)
