"""Jobs over the prediction log: rescoring, segments, parity, recency, dedupe and rollouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.functions.parsing import normalized_label
from metricwatch.functions.scoring import heuristic_prediction, heuristic_score, risk_level
from metricwatch.operators import audit
from metricwatch.operators.features import with_interactions, with_rolling_means
from metricwatch.operators.sequence import with_global_index, with_prefix_sum
from metricwatch.schema import BASE_METRICS, ENTITY, FEATURES, HEURISTIC_VERSION, LOG_COLUMNS
from metricwatch.session import configure_session, job_dir, run_dir, stage
from metricwatch.sources.reports import replace_report, replace_table, write_table
from metricwatch.sources.tables import read_table

LOG_FEATURE_COLUMNS = ["log_id", "timestamp", ENTITY, *FEATURES]


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, data_dir, "prediction_log")


def heuristic_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore every logged request with the rule and check it against what was logged."""
    log = prediction_log(spark, data_dir)
    score = heuristic_score()
    pred = heuristic_prediction(score)
    scored = log.select(
        "log_id",
        score.alias("anomaly_score"),
        pred.alias("prediction"),
        risk_level(score, pred).alias("risk_level"),
        F.col("model_version").alias("_v"),
        normalized_label("prediction").alias("_lp"),
        F.col("anomaly_score").alias("_ls"),
        normalized_label("risk_level").alias("_lr"),
    )
    matches = (
        (F.col("_v") == HEURISTIC_VERSION)
        & (F.col("_lp") == F.col("prediction"))
        & (F.col("_ls") == F.col("anomaly_score"))
        & (F.col("_lr") == F.col("risk_level"))
    )
    return scored.withColumn("matches_log", F.coalesce(matches, F.lit(False))).drop("_v", "_lp", "_ls", "_lr")


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-server rows, anomaly and high-risk rates and mean score."""
    return audit.segment_metrics(prediction_log(spark, data_dir))


def parity_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, group_column: str = ENTITY) -> DataFrame:
    """Parity of anomaly and high-risk rates across segments; saves the report, and the segments as rows beside it."""
    log = prediction_log(spark, data_dir)
    out_dir = out_dir or job_dir(spark, "parity_report", data_dir)
    segments = audit.segment_metrics(log, group_column).transform(stage)
    overall = log.agg(*audit.rate_aggregates()).drop("mean_score")
    summary = audit.parity_summary(segments, overall).select(
        "rows", "anomaly_rate", "high_risk_rate", "anomaly_gap", "anomaly_ratio", "high_risk_gap",
        "high_risk_ratio", "segments", "small_segments", "alert",
    )
    replace_report(summary, f"{out_dir}/parity_report")
    replace_table(segments, f"{out_dir}/parity_segments", file_format="json")
    return summary


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the log per model version and overall (model_version null)."""
    log = prediction_log(spark, data_dir)
    p = normalized_label("prediction")
    return log.rollup("model_version").agg(
        F.count(F.lit(1)).alias("total_predictions"),
        F.count_if(p == "normal").alias("normal_predictions"),
        F.count_if(p == "anomaly").alias("anomaly_predictions"),
        F.round(F.avg("anomaly_score"), 6).alias("mean_score"),
    )


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    log = prediction_log(spark, data_dir)
    return log.groupBy("risk_level").agg(F.count(F.lit(1)).alias("rows")).orderBy("risk_level")


LATEST_COLUMNS = ["position", "log_id", "timestamp", "request_id", ENTITY, "prediction", "anomaly_score", "risk_level", "model_version"]


def latest_predictions(spark: SparkSession, data_dir: str, n: int | None = 100) -> DataFrame:
    """The newest ``n`` predictions oldest first; 0 or None returns the whole log in order."""
    log = prediction_log(spark, data_dir)
    if n:
        return audit.positioned(audit.newest(log, n)).select(*LATEST_COLUMNS)
    indexed = with_global_index(log, ["timestamp", "log_id"], "position")
    return indexed.withColumn("position", F.col("position").cast("int")).select(*LATEST_COLUMNS)


def recent_class_counts(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    log = prediction_log(spark, data_dir)
    return audit.newest(log, n).groupBy("prediction").agg(F.count(F.lit(1)).alias("rows"))


def top_anomalous_servers(spark: SparkSession, data_dir: str, k: int = 10, minimum_rows: int = 100) -> DataFrame:
    """The k busiest-enough servers with the highest anomaly rate."""
    seg = audit.segment_metrics(prediction_log(spark, data_dir), rounded=False).filter(F.col("rows") >= minimum_rows)
    top = seg.orderBy(F.col("anomaly_rate").desc(), F.col("rows").desc(), F.col("segment").asc()).limit(k)
    w = Window.orderBy(F.col("anomaly_rate").desc(), F.col("rows").desc(), F.col("segment").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "segment", "rows", F.round("anomaly_rate", 6).alias("anomaly_rate")
    )


def version_rollout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic share and behaviour of each model version per day."""
    log = prediction_log(spark, data_dir).withColumn("date", F.to_date("timestamp"))
    per = log.groupBy("model_version", "date").agg(*audit.rate_aggregates())
    day = log.groupBy("date").agg(F.count(F.lit(1)).alias("_day_rows"))
    return per.join(day, "date").select(
        "model_version", "date", "rows", "anomaly_rate", "high_risk_rate", "mean_score",
        F.round(F.col("rows") / F.col("_day_rows"), 6).alias("share_of_day"),
    )


DEDUPE_COLUMNS = ["log_id", "timestamp", "request_id", ENTITY, "prediction", "anomaly_score", "risk_level", "model_version"]


def prediction_log_dedupe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop rows logged twice (equal in everything but log_id), keeping the smallest log_id.

    Written by date to a new location. ``min`` combines copies map-side before the shuffle.
    """
    log = prediction_log(spark, data_dir)
    out_dir = out_dir or run_dir(spark, "prediction_log_dedupe")
    kept = log.groupBy(*LOG_COLUMNS).agg(F.min("log_id").alias("log_id")).select("log_id", *LOG_COLUMNS)
    write_table(kept.withColumn("date", F.to_date("timestamp")), f"{out_dir}/prediction_log", partition_by=["date"])
    return spark.read.parquet(f"{out_dir}/prediction_log").select(*DEDUPE_COLUMNS)


def log_feature_frame(log: DataFrame) -> DataFrame:
    """The 14 features rebuilt from logged requests (no dedupe, no clipping)."""
    return with_interactions(with_rolling_means(log, ["timestamp", "log_id"])).select(*LOG_FEATURE_COLUMNS)


def log_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_feature_frame(prediction_log(spark, data_dir))


def halves_frame(log: DataFrame, order_cols: list[str] = ["timestamp", "log_id"]) -> DataFrame:
    """``half``: the first floor(n/2) rows in time order are ``baseline``, the rest ``current``."""
    indexed = with_global_index(log, order_cols, "_i")
    n = indexed.count()
    return indexed.withColumn("half", F.when(F.col("_i") <= F.lit(n // 2), F.lit("baseline")).otherwise(F.lit("current")))


def split_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    log = prediction_log(spark, data_dir).select("log_id", "timestamp")
    return halves_frame(log).select("log_id", "half")


def rolling_anomaly_rate_frame(log: DataFrame, window: int = 100) -> DataFrame:
    """After each row in log_id order, the anomaly share of it and the rows before it (at most ``window``).

    Prefix sums over the global order: rate(i) = (S(i) - S(i - window)) / min(i, window).
    """
    flags = log.select("log_id", F.coalesce(normalized_label("prediction") == "anomaly", F.lit(False)).cast("long").alias("_a"))
    indexed = with_global_index(flags, ["log_id"], "_i")
    summed = with_prefix_sum(indexed, "_i", "_a", "_s").transform(stage)
    earlier = summed.select((F.col("_i") + window).alias("_i"), F.col("_s").alias("_s_before"))
    joined = summed.join(earlier, "_i", "left")
    rate = (F.col("_s") - F.coalesce(F.col("_s_before"), F.lit(0))) / F.least(F.col("_i"), F.lit(window))
    return joined.select("log_id", rate.cast("double").alias("anomaly_rate"))


def rolling_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_anomaly_rate_frame(prediction_log(spark, data_dir))
