"""Drift jobs: input features against a model's training reference, and output drift of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.operators.drift import categorical_psi, numeric_psi, numeric_psi_by_reference, unpivot_features
from metricwatch.operators.sequence import with_key_index
from metricwatch.plans.metrics import clean_metrics_frame, feature_table_frame
from metricwatch.plans.predictions import halves_frame, log_feature_frame, prediction_log
from metricwatch.schema import BASE_METRICS, DRIFT_THRESHOLD, ENTITY, FEATURES, TIME
from metricwatch.session import configure_session, job_dir, stage
from metricwatch.sources.reports import replace_report
from metricwatch.sources.tables import read_table

DEFAULT_VERSION = "v1"


def reference_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, data_dir, "reference_features")


def _feature_order(features: list[str]) -> DataFrame:
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(f, i + 1) for i, f in enumerate(features)], "feature string, position int")


def feature_psi(reference: DataFrame, current: DataFrame, features: list[str], group_cols: list[str] = [], approximate: bool = False) -> DataFrame:
    """PSI of each feature (one shared pass over the long form); every listed feature gets a row."""
    ref_long = unpivot_features(reference, features, group_cols)
    cur_long = unpivot_features(current, features, group_cols)
    psi = numeric_psi(ref_long, cur_long, group_cols + ["feature"], approximate=approximate)
    order = F.broadcast(_feature_order(features))
    return order.join(psi, "feature", "left").select(
        *group_cols, "feature", "position", F.coalesce("psi", F.lit(0.0)).alias("psi"), F.coalesce("bins", F.lit(0)).alias("bins")
    )


def with_drift_flags(psi: DataFrame, threshold: float, group_cols: list[str] = []) -> DataFrame:
    """Add ``drifted`` and the group's ``max_psi`` (a window over the small per-feature table)."""
    w = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    return psi.withColumns({"max_psi": F.max("psi").over(w), "drifted": F.col("psi") > threshold})


def numeric_psi_job(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """PSI of each base metric: a version's training reference against all logged requests."""
    ref = reference_rows(spark, data_dir).filter(F.col("model_version") == model_version)
    return feature_psi(ref, prediction_log(spark, data_dir), BASE_METRICS).select("feature", "psi", "bins")


def feature_drift_frame(reference: DataFrame, current: DataFrame, threshold: float = DRIFT_THRESHOLD, approximate: bool = False) -> DataFrame:
    psi = feature_psi(reference, current, FEATURES, approximate=approximate)
    return with_drift_flags(psi, threshold).select("feature", "position", "psi", "drifted", "max_psi")


def feature_drift(
    spark: SparkSession, data_dir: str, model_version: str = DEFAULT_VERSION, threshold: float = DRIFT_THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """PSI of all 14 features: training reference against the production log's features."""
    out_dir = out_dir or job_dir(spark, "feature_drift", data_dir)
    ref = reference_rows(spark, data_dir).filter(F.col("model_version") == model_version)
    current = log_feature_frame(prediction_log(spark, data_dir))
    result = feature_drift_frame(ref, current, threshold).transform(stage)
    replace_report(result, f"{out_dir}/drift_report")
    return result


def approximate_feature_drift(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_VERSION, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Feature drift with decile edges from bounded-memory quantile sketches."""
    ref = reference_rows(spark, data_dir).filter(F.col("model_version") == model_version)
    current = log_feature_frame(prediction_log(spark, data_dir))
    return feature_drift_frame(ref, current, threshold, approximate=True).select("feature", "psi", "drifted")


def drift_pair_detection(spark: SparkSession, data_dir: str, threshold: float = DRIFT_THRESHOLD, split: str = "2026-01-16", shift: float = 30.0) -> DataFrame:
    """Feature drift on a pair built from the clean features: CPU shifted in the later part."""
    features = stage(feature_table_frame(spark, data_dir).select(TIME, *FEATURES))
    cut = F.lit(split).cast("timestamp")
    reference = features.filter(F.col(TIME) < cut)
    current = features.filter(F.col(TIME) >= cut).withColumns(
        {"cpu_usage": F.col("cpu_usage") + shift, "cpu_usage_roll_mean_3": F.col("cpu_usage_roll_mean_3") + shift}
    )
    return feature_drift_frame(reference, current, threshold).select("feature", "psi", "drifted")


def daily_feature_drift(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_VERSION, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """PSI of each base metric per day of the log against a version's training reference.

    The reference edges are computed once; each day is one more group of the binned counts.
    """
    ref = reference_rows(spark, data_dir).filter(F.col("model_version") == model_version)
    log = prediction_log(spark, data_dir).withColumn("date", F.to_date("timestamp"))
    days = log.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    ref_long = unpivot_features(ref, BASE_METRICS)
    cur_long = unpivot_features(log, BASE_METRICS, ["date"])
    psi = numeric_psi(ref_long, cur_long, ["feature"], split_cols=["date"])
    return psi.join(days, "date").select("date", "feature", "psi", (F.col("psi") > threshold).alias("drifted"), "rows")


def _halves(log: DataFrame) -> DataFrame:
    return halves_frame(log.select("log_id", "timestamp", "prediction", "anomaly_score"))


def categorical_psi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of the prediction class between the log's baseline and current halves."""
    return categorical_psi(_halves(prediction_log(spark, data_dir)), "half", "prediction", "baseline", "current")


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    halves = _halves(prediction_log(spark, data_dir)).filter(F.col("prediction").isNotNull())
    counts = halves.groupBy("half", "prediction").agg(F.count(F.lit(1)).alias("_c"))
    totals = halves.groupBy("half").agg(F.count(F.lit(1)).alias("_t"))
    return counts.join(totals, "half").select("half", "prediction", F.round(F.col("_c") / F.col("_t"), 6).alias("share"))


def _score_shift(halves: DataFrame) -> DataFrame:
    means = halves.agg(
        F.avg(F.when(F.col("half") == "baseline", F.col("anomaly_score"))).alias("_b"),
        F.avg(F.when(F.col("half") == "current", F.col("anomaly_score"))).alias("_c"),
    )
    both = F.col("_b").isNotNull() & F.col("_c").isNotNull()
    return means.select(
        F.when(both, F.round("_b", 6)).alias("baseline_mean"),
        F.when(both, F.round("_c", 6)).alias("current_mean"),
        F.when(both, F.round(F.abs(F.col("_c") - F.col("_b")), 6)).alias("shift"),
    )


def score_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score_shift(_halves(prediction_log(spark, data_dir)))


def prediction_drift_frame(log: DataFrame, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Output drift of a log: class PSI and score shift between its halves, one verdict row."""
    halves = _halves(log).transform(stage)
    sizes = halves.agg(
        F.count_if(F.col("half") == "baseline").alias("baseline_rows"), F.count_if(F.col("half") == "current").alias("current_rows")
    )
    cat = categorical_psi(halves, "half", "prediction", "baseline", "current").select(F.col("psi").alias("_cpsi"))
    shift = _score_shift(halves).select(F.col("shift").alias("_shift"))
    row = sizes.crossJoin(cat).crossJoin(shift)
    ok = (F.col("baseline_rows") + F.col("current_rows")) >= 2
    drift = (F.col("_cpsi") > threshold) | F.coalesce(F.col("_shift") > threshold, F.lit(False))
    return row.select(
        "baseline_rows",
        "current_rows",
        F.when(ok, F.col("_cpsi")).alias("class_psi"),
        F.when(ok, F.col("_shift")).alias("score_shift"),
        F.when(ok, drift).otherwise(F.lit(False)).alias("drift"),
        F.when(ok, F.greatest(F.col("_cpsi"), F.coalesce(F.col("_shift"), F.lit(0.0)))).alias("max_score"),
        F.when(ok, F.lit("completed")).otherwise(F.lit("skipped")).alias("status"),
    )


def prediction_drift(spark: SparkSession, data_dir: str, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    return prediction_drift_frame(prediction_log(spark, data_dir), threshold)


def production_drift_frame(log: DataFrame, references: DataFrame, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Output drift of the log and input drift of its features against each version's reference."""
    output = prediction_drift_frame(log, threshold)
    current = log_feature_frame(log)
    # the current side is shared by every version: it is binned once on the union of their edges
    psi = numeric_psi_by_reference(
        unpivot_features(references, FEATURES, ["model_version"]), unpivot_features(current, FEATURES), ["feature"], ["model_version"]
    )
    psi = psi.join(F.broadcast(_feature_order(FEATURES)), "feature")
    inputs = psi.groupBy("model_version").agg(
        F.max("psi").alias("_max_psi"),
        F.array_sort(F.collect_list(F.when(F.col("psi") > threshold, F.struct("position", "feature"))))["feature"].alias(
            "drifted_features"
        ),
    )
    joined = inputs.crossJoin(output.select(F.col("drift").alias("_od"), F.col("max_score").alias("_om")))
    return joined.select(
        "model_version",
        F.col("_od").alias("output_drift"),
        (F.col("_max_psi") > threshold).alias("data_drift"),
        (F.col("_od") | (F.col("_max_psi") > threshold)).alias("drift_detected"),
        F.round(F.greatest(F.coalesce("_om", F.lit(0.0)), F.col("_max_psi")), 6).alias("max_drift_score"),
        "drifted_features",
        F.lit("completed").alias("status"),
    )


def production_drift(
    spark: SparkSession, data_dir: str, model_version: str | None = None, threshold: float = DRIFT_THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """Combined output and input drift of the production log, one row per model version.

    Saves the report and records the latest drift score as a gauge for alerting.
    """
    out_dir = out_dir or job_dir(spark, "production_drift", data_dir)
    refs = reference_rows(spark, data_dir)
    if model_version is not None:
        refs = refs.filter(F.col("model_version") == model_version)
    result = production_drift_frame(prediction_log(spark, data_dir), refs, threshold).transform(stage)
    replace_report(result, f"{out_dir}/drift_report")
    gauge = result.agg(F.max("max_drift_score").alias("value")).select(
        F.current_timestamp().alias("set_at"), F.lit("drift_score").alias("metric"), "value"
    )
    replace_report(gauge, f"{out_dir}/drift_score_gauge")
    return result


def server_drift_ranking(spark: SparkSession, data_dir: str, minimum_rows: int = 20) -> DataFrame:
    """Servers whose own metrics drift most between the first and second halves of their readings."""
    clean = clean_metrics_frame(spark, data_dir)
    indexed = with_key_index(clean, [ENTITY], [TIME, "line_id"], "_k")
    sizes = clean.groupBy(ENTITY).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= minimum_rows)
    halves = indexed.join(sizes, ENTITY).withColumn("_first", F.col("_k") <= F.floor(F.col("rows") / 2))
    halves = stage(halves.select(ENTITY, "_first", *BASE_METRICS))
    long = unpivot_features(halves, BASE_METRICS, [ENTITY, "_first"])
    psi = numeric_psi(long.filter("_first"), long.filter(~F.col("_first")), [ENTITY, "feature", "position"])
    best = psi.groupBy(ENTITY).agg(
        F.max("psi").alias("max_psi"), F.max_by("feature", F.struct(F.col("psi"), -F.col("position"))).alias("feature")
    )
    return best.join(sizes, ENTITY).select(ENTITY, "rows", "max_psi", "feature")
