"""Drift verdicts on a schedule: what a check every few hours would have reported.

Each check at time ``t`` looks at the log written before ``t`` and at the training
reference of the version in production at ``t``. Instead of re-running the drift job on
every prefix of the log, every row is tagged once with the first check that sees it
(``_c_in``) and with the first check at which it falls into the baseline half
(``_c_base``); class counts, score sums and feature-bin counts are aggregated per check
index and accumulated over the (small) grid of check times. The work grows with the log
once, not once per check.

Baseline membership: with rows numbered ``k = 1..n`` in (timestamp, log_id) order, row
``k`` is in the baseline half of a prefix of ``n_t`` rows when ``k <= floor(n_t / 2)``,
that is when row ``2k`` is already in the prefix. So ``_c_base(k) = _c_in(2k)``, a single
equi-join on the row number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.operators.drift import EPSILON, bin_index, decile_edges, unpivot_features
from metricwatch.operators.sequence import with_global_index
from metricwatch.plans.drift import DEFAULT_VERSION, reference_rows
from metricwatch.plans.model import versions_at
from metricwatch.plans.predictions import log_feature_frame, prediction_log
from metricwatch.schema import DRIFT_THRESHOLD, FEATURES
from metricwatch.session import configure_session, stage
from metricwatch.sources.tables import read_table

FIRST_CHECK = "2026-01-01 06:00:00"
EVERY_HOURS = 6


def check_times(log: DataFrame, first_check: str, every_hours: int) -> DataFrame:
    """``checked_at`` every ``every_hours`` from ``first_check`` through the last log time, with index ``_c``."""
    start = F.lit(first_check).cast("timestamp")
    last = log.agg(F.max("timestamp").alias("_last"))
    seq = F.sequence(start, F.col("_last"), F.expr(f"INTERVAL {int(every_hours)} HOURS"))
    checks = last.select(F.explode(F.when(F.col("_last") >= start, seq)).alias("checked_at"))
    every_us = every_hours * 3600 * 1_000_000
    index = F.round((F.unix_micros("checked_at") - F.unix_micros(start)) / F.lit(every_us)).cast("long")
    return checks.withColumn("_c", index)


def first_check_seeing(time_col: str, first_check: str, every_hours: int) -> F.Column:
    """Index of the first check strictly after the row's time (the first check that counts it)."""
    every_us = every_hours * 3600 * 1_000_000
    start = F.unix_micros(F.lit(first_check).cast("timestamp"))
    return F.greatest(F.floor((F.unix_micros(time_col) - start) / F.lit(every_us)) + 1, F.lit(0)).cast("long")


def _running(df: DataFrame, part: list[str], cols: dict[str, str]) -> DataFrame:
    w = Window.partitionBy(*part).orderBy("_c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({out: F.sum(F.coalesce(F.col(src), F.lit(0))).over(w) for out, src in cols.items()})


def _check_grid(keys: DataFrame, last_check: int) -> DataFrame:
    """Every key repeated for check indexes ``_c0`` (or 0) .. ``last_check``; both bounds are small."""
    lo = F.col("_c0") if "_c0" in keys.columns else F.lit(0).cast("long")
    return keys.withColumn("_c", F.explode(F.sequence(lo, F.lit(last_check).cast("long")))).drop("_c0")


def output_drift_by_check(log: DataFrame, checks: DataFrame, last_check: int, first_check: str, every_hours: int) -> DataFrame:
    """Per check index: rows seen, baseline size, class PSI and score shift between the halves."""
    tagged = log.select("log_id", "timestamp", "prediction", "anomaly_score").withColumn(
        "_c_in", first_check_seeing("timestamp", first_check, every_hours)
    )
    indexed = with_global_index(tagged, ["timestamp", "log_id"], "_k")
    partner = indexed.filter(F.col("_k") % 2 == 0).select((F.col("_k") / 2).cast("long").alias("_k"), F.col("_c_in").alias("_c_base"))
    rows = indexed.join(partner, "_k", "left").filter(F.col("_c_in") <= last_check).transform(stage)

    seen = rows.groupBy(F.col("_c_in").alias("_c")).agg(
        F.count(F.lit(1)).alias("_dn"), F.sum("anomaly_score").alias("_ds"), F.count("anomaly_score").alias("_dm")
    )
    base = rows.filter(F.col("_c_base").isNotNull()).groupBy(F.col("_c_base").alias("_c")).agg(
        F.count(F.lit(1)).alias("_dh"), F.sum("anomaly_score").alias("_dbs"), F.count("anomaly_score").alias("_dbm")
    )
    totals = checks.select("_c").join(seen, "_c", "left").join(base, "_c", "left")
    totals = _running(totals, [], {"_n": "_dn", "_s": "_ds", "_m": "_dm", "_h": "_dh", "_bs": "_dbs", "_bm": "_dbm"})

    labelled = rows.filter(F.col("prediction").isNotNull())
    cls_seen = labelled.groupBy("prediction", F.col("_c_in").alias("_c")).agg(F.count(F.lit(1)).alias("_dp"))
    cls_base = labelled.filter(F.col("_c_base").isNotNull()).groupBy("prediction", F.col("_c_base").alias("_c")).agg(
        F.count(F.lit(1)).alias("_dbp")
    )
    cats = cls_seen.groupBy("prediction").agg(F.min("_c").alias("_c0"))
    cls = _check_grid(cats, last_check).join(cls_seen, ["prediction", "_c"], "left").join(cls_base, ["prediction", "_c"], "left")
    cls = _running(cls, ["prediction"], {"_p": "_dp", "_bp": "_dbp"}).join(totals.select("_c", "_n", "_h"), "_c")
    r = F.col("_bp") / F.col("_h") + EPSILON
    c = (F.col("_p") - F.col("_bp")) / (F.col("_n") - F.col("_h")) + EPSILON
    class_psi = cls.filter(F.col("_p") > 0).groupBy("_c").agg(F.sum((c - r) * F.ln(c / r)).alias("_cpsi"))

    out = totals.join(class_psi, "_c", "left")
    halves_filled = (F.col("_h") > 0) & (F.col("_n") > F.col("_h"))
    scored = (F.col("_bm") > 0) & (F.col("_m") > F.col("_bm"))
    shift = F.abs((F.col("_s") - F.col("_bs")) / (F.col("_m") - F.col("_bm")) - F.col("_bs") / F.col("_bm"))
    return out.select(
        "_c",
        "_n",
        F.when(halves_filled, F.round(F.coalesce("_cpsi", F.lit(0.0)), 6)).otherwise(F.lit(0.0)).alias("_class_psi"),
        F.when(scored, F.round(shift, 6)).alias("_shift"),
    )


def input_drift_by_check(
    log: DataFrame, references: DataFrame, check_versions: DataFrame, last_check: int, first_check: str, every_hours: int
) -> DataFrame:
    """Per check index: the largest feature PSI of the log so far against the version in force.

    Only versions in force at some check are binned; each current value is binned once per
    such version (a handful, bounded by the registry, not by the data).
    """
    needed = check_versions.select("model_version").distinct()
    refs = references.join(F.broadcast(needed), "model_version")
    ref_long = unpivot_features(refs, FEATURES, ["model_version"])
    ref_vals = ref_long.select("model_version", "feature", F.round(F.col("value"), 9).alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    edges = decile_edges(ref_vals, ["model_version", "feature"]).filter(F.size("_edges") >= 3).transform(stage)
    ref_counts = (
        ref_vals.join(F.broadcast(edges), ["model_version", "feature"])
        .withColumn("_bin", bin_index(F.col("_edges"), F.col("_v")))
        .groupBy("model_version", "feature", "_bin")
        .agg(F.count(F.lit(1)).alias("_rc"))
    )
    ref_tot = ref_counts.groupBy("model_version", "feature").agg(F.sum("_rc").alias("_rt"))

    feats = log_feature_frame(log).withColumn("_c", first_check_seeing("timestamp", first_check, every_hours))
    cur_long = unpivot_features(feats.filter(F.col("_c") <= last_check), FEATURES, ["_c"])
    cur_vals = cur_long.select("_c", "feature", F.round(F.col("value"), 9).alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    cur_counts = (
        cur_vals.join(F.broadcast(edges), "feature")
        .withColumn("_bin", bin_index(F.col("_edges"), F.col("_v")))
        .groupBy("model_version", "feature", "_bin", "_c")
        .agg(F.count(F.lit(1)).alias("_dc"))
    )
    keys = edges.select("model_version", "feature", F.explode(F.sequence(F.lit(0), F.size("_edges") - 2)).alias("_bin"))
    grid = _check_grid(keys, last_check).join(cur_counts, ["model_version", "feature", "_bin", "_c"], "left")
    cum = _running(grid, ["model_version", "feature", "_bin"], {"_cc": "_dc"})
    cum = cum.join(check_versions.select("_c", "model_version"), ["_c", "model_version"])
    cur_tot = cum.groupBy("_c", "model_version", "feature").agg(F.sum("_cc").alias("_ct"))
    bins = (
        cum.join(ref_counts, ["model_version", "feature", "_bin"], "left")
        .join(ref_tot, ["model_version", "feature"], "left")
        .join(cur_tot, ["_c", "model_version", "feature"])
    )
    r = F.coalesce(F.col("_rc"), F.lit(0)) / F.col("_rt") + EPSILON
    c = F.col("_cc") / F.col("_ct") + EPSILON
    psi = bins.filter(F.col("_ct") > 0).groupBy("_c", "feature").agg(F.round(F.sum((c - r) * F.ln(c / r)), 6).alias("_psi"))
    return psi.groupBy("_c").agg(F.max("_psi").alias("_max_psi"))


def scheduled_drift_frame(
    log: DataFrame,
    references: DataFrame,
    events: DataFrame,
    threshold: float = DRIFT_THRESHOLD,
    first_check: str = FIRST_CHECK,
    every_hours: int = EVERY_HOURS,
    default_version: str = DEFAULT_VERSION,
) -> DataFrame:
    checks = check_times(log, first_check, every_hours).transform(stage)
    last = checks.agg(F.max("_c")).first()[0]
    if last is None:
        return checks.select(
            "checked_at",
            F.lit(None).cast("string").alias("model_version"),
            F.lit(False).alias("drift_detected"),
            F.lit(None).cast("double").alias("max_drift_score"),
            F.lit("skipped").alias("status"),
        )
    in_force = versions_at(checks, events, "checked_at")
    check_versions = in_force.select(
        "checked_at", "_c", F.coalesce("production_version", F.lit(default_version)).alias("model_version")
    ).transform(stage)
    output = output_drift_by_check(log, checks, last, first_check, every_hours)
    inputs = input_drift_by_check(log, references, check_versions, last, first_check, every_hours)
    d = check_versions.join(output, "_c", "left").join(inputs, "_c", "left")
    completed = F.coalesce(F.col("_n"), F.lit(0)) >= 2
    max_psi = F.coalesce(F.col("_max_psi"), F.lit(0.0))
    output_drift = (F.col("_class_psi") > threshold) | F.coalesce(F.col("_shift") > threshold, F.lit(False))
    output_max = F.greatest(F.col("_class_psi"), F.coalesce(F.col("_shift"), F.lit(0.0)))
    return d.select(
        "checked_at",
        "model_version",
        F.when(completed, output_drift | (max_psi > threshold)).otherwise(F.lit(False)).alias("drift_detected"),
        F.when(completed, F.round(F.greatest(output_max, max_psi), 6)).alias("max_drift_score"),
        F.when(completed, F.lit("completed")).otherwise(F.lit("skipped")).alias("status"),
    )


def scheduled_drift_check(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DRIFT_THRESHOLD,
    first_check: str = FIRST_CHECK,
    every_hours: int = EVERY_HOURS,
) -> DataFrame:
    """The production drift verdict every six hours over the log written before each check."""
    configure_session(spark)
    log = prediction_log(spark, data_dir)
    return scheduled_drift_frame(
        log, reference_rows(spark, data_dir), read_table(spark, data_dir, "model_events"), threshold, first_check, every_hours
    )
