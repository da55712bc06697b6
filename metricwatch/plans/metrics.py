"""Jobs over the landed metric readings: quality, cleaning, features and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.parsing import reading_time
from metricwatch.functions.scoring import with_heuristic_scores
from metricwatch.operators.cleaning import CLEAN_COLUMNS, clean_readings
from metricwatch.operators.features import feature_rows
from metricwatch.operators.quality import enforce_quality, quality_checks, quality_report, structure_checks
from metricwatch.operators.sequence import BUCKET, forward_fill, with_time_buckets
from metricwatch.schema import BASE_METRICS, ENTITY, FEATURES, LABEL, RAW_COLUMNS, TIME
from metricwatch.session import configure_session, job_dir, stage
from metricwatch.sources.reports import replace_report, replace_table
from metricwatch.sources.tables import read_table

FEATURE_TABLE_COLUMNS = CLEAN_COLUMNS + FEATURES[6:]


def checkpointed(df: DataFrame) -> DataFrame:
    """Persist an intermediate table in the shared checkpoint folder and cut its lineage."""
    return df.transform(stage)


def _r6(c) -> F.Column:
    return F.round(c, 6)


def metric_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate the raw metric table: every check with its count, severity and the verdict.

    The report is saved as JSON before a strict run fails on errors.
    """
    configure_session(spark)
    out_dir = out_dir or job_dir(spark, "metric_quality_report", data_dir)
    raw = read_table(spark, data_dir, "metric_readings")
    report = quality_report(raw).select("check", "column", "severity", "violations", "rows", "valid")
    saved = replace_report(report, f"{out_dir}/quality_report")
    if strict:
        enforce_quality(saved)
    return saved


def clean_metrics_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean metric table as a lazy DataFrame (no writes)."""
    configure_session(spark)
    return clean_readings(read_table(spark, data_dir, "metric_readings"), stage=checkpointed)


def clean_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair-mode cleaning: records the quality report, then replaces the clean table, partitioned by date."""
    configure_session(spark)
    metric_quality_report(spark, data_dir, out_dir=out_dir, strict=False)
    clean = clean_metrics_frame(spark, data_dir).withColumn("date", F.to_date(TIME))
    return replace_table(clean, out_dir or job_dir(spark, "clean_metrics", data_dir), ["date"]).select(*CLEAN_COLUMNS)


def clean_metrics_strict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the clean table only if no error check fails. One row says what was found and written.

    The quality report, with the checks of the table's structure, is saved in either case.
    """
    configure_session(spark)
    out_dir = out_dir or job_dir(spark, "clean_metrics", data_dir)
    raw = read_table(spark, data_dir, "metric_readings")
    report = replace_table(structure_checks(raw).unionByName(quality_checks(raw)), f"{out_dir}/strict_report")
    failing = report.filter("violations > 0").collect()  # a few dozen checks at most
    per_column = {"missing_column", "numeric", "finite", "missing", "below_min", "above_max"}
    names = {
        severity: sorted(f"{r['check']}:{r['column']}" if r["check"] in per_column else r["check"] for r in failing if r["severity"] == severity)
        for severity in ("error", "warning")
    }
    cleaned = 0
    if not names["error"]:
        clean = clean_metrics_frame(spark, data_dir).withColumn("date", F.to_date(TIME))
        cleaned = replace_table(clean, out_dir, ["date"]).count()
    return spark.createDataFrame(
        [(not names["error"], raw.count(), names["error"], names["warning"], cleaned)],
        "valid boolean, rows bigint, errors array<string>, warnings array<string>, cleaned_rows bigint",
    )


def feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 14 model features per clean reading; replaces the feature table and writes the feature order."""
    configure_session(spark)
    features = feature_table_frame(spark, data_dir).withColumn("date", F.to_date(TIME))
    order = spark.createDataFrame([(i + 1, f) for i, f in enumerate(FEATURES)], "position int, feature string")
    out_dir = out_dir or job_dir(spark, "feature_table", data_dir)
    replace_report(order, f"{out_dir}/feature_order")
    return replace_table(features, out_dir, ["date"]).select(*FEATURE_TABLE_COLUMNS)


def feature_table_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(clean_metrics_frame(spark, data_dir)).select(*FEATURE_TABLE_COLUMNS)


def server_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which servers are anomalous and how often, with their peak rolling latency."""
    scored = with_heuristic_scores(feature_table_frame(spark, data_dir))
    return scored.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("rows"),
        _r6(F.avg((F.col("prediction") == "anomaly").cast("double"))).alias("anomaly_rate"),
        _r6(F.avg((F.col("risk_level") == "high").cast("double"))).alias("high_risk_rate"),
        _r6(F.avg("anomaly_score")).alias("mean_score"),
        F.max("avg_latency_ms_roll_mean_3").alias("peak_latency_roll_mean"),
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive anomalous readings per server.

    Each anomalous row is labelled with the last normal row before it (an as-of lookup);
    rows sharing that label form one run, which is then aggregated.
    """
    scored = with_heuristic_scores(clean_metrics_frame(spark, data_dir))
    order = F.struct(TIME, "line_id")
    marked = scored.withColumn("_normal_mark", F.when(F.col("prediction") != "anomaly", order))
    marked = with_time_buckets(marked, [ENTITY], TIME)
    filled = forward_fill(marked, [ENTITY], [TIME, "line_id"], "_normal_mark", "_run").drop(BUCKET)
    runs = filled.filter(F.col("prediction") == "anomaly")
    return runs.groupBy(ENTITY, "_run").agg(
        F.min(TIME).alias("started_at"),
        F.max(TIME).alias("ended_at"),
        F.count(F.lit(1)).alias("readings"),
        F.min("anomaly_score").alias("worst_score"),
        F.max((F.col("risk_level") == "high")).alias("high_risk"),
        F.min_by("line_id", order).alias("first_line_id"),
    ).drop("_run")


def hourly_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and hour, and per hour across servers: counts, means and maxima."""
    clean = clean_metrics_frame(spark, data_dir).withColumn("hour", F.date_trunc("hour", TIME))
    out = clean.rollup("hour", ENTITY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("cpu_usage").alias("cpu_mean"),
        F.max("cpu_usage").alias("cpu_max"),
        F.avg("avg_latency_ms").alias("latency_mean"),
        F.max("avg_latency_ms").alias("latency_max"),
        F.avg("error_rate").alias("error_rate_mean"),
        F.grouping("hour").alias("_g"),
    )
    return out.filter(F.col("_g") == 0).drop("_g")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: parsed rows, rows landed after their reading day, worst delay."""
    configure_session(spark)
    raw = read_table(spark, data_dir, "metric_readings")
    ts = reading_time(TIME)
    d = raw.select("source_file", "ingested_at", ts.alias("_ts"))
    delay = F.unix_seconds(F.col("ingested_at")) - F.unix_seconds(F.col("_ts"))
    return d.groupBy("source_file").agg(
        F.count_if(F.col("_ts").isNotNull()).alias("rows"),
        F.count_if(F.to_date("_ts") < F.to_date("ingested_at")).alias("late_rows"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
        F.count_if(F.col("_ts").isNull()).alias("unparsed_rows"),
    )


def duplicate_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records landed more than once, within or across landing files."""
    raw = read_table(spark, data_dir, "metric_readings")
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
        )
        .filter(F.col("copies") > 1)
        .select("first_line_id", "copies", "files")
    )


def estimate_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected anomaly share for forest training, from the clean table's labels."""
    clean = clean_metrics_frame(spark, data_dir)
    return contamination_of(clean)


def contamination_of(clean: DataFrame) -> DataFrame:
    positives = F.count_if(F.col(LABEL) > 0)
    share = F.round(F.least(F.greatest(F.avg(LABEL).cast("double"), F.lit(0.01)), F.lit(0.3)), 6)
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        positives.alias("positives"),
        F.when(positives > 0, share).otherwise(F.lit(0.05)).alias("contamination"),
    )


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the rule-based scorer against the clean table's labels, per day and overall."""
    scored = with_heuristic_scores(clean_metrics_frame(spark, data_dir)).withColumn("date", F.to_date(TIME))
    return confusion_metrics(scored.rollup("date"), F.col(LABEL) == 1, F.col("prediction") == "anomaly")


def confusion_metrics(grouped, actual: F.Column, predicted: F.Column, *others: F.Column) -> DataFrame:
    """tp, fp, fn, tn and the derived rates (6 decimals, 0 on a zero denominator), after the aggregates ``others``.

    Rows of which ``actual`` is null count in none of them.
    """
    tp = F.count_if(actual & predicted)
    fp = F.count_if(~actual & predicted)
    fn = F.count_if(actual & ~predicted)
    tn = F.count_if(~actual & ~predicted)
    counted = grouped.agg(*others, tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"))

    rates = quality_rates(*[F.col(c) for c in ("tp", "fp", "fn", "tn")])
    return counted.select("*", *[rate.alias(name) for name, rate in rates.items()])


def quality_rates(tp: F.Column, fp: F.Column, fn: F.Column, tn: F.Column) -> dict[str, F.Column]:
    """The rates that follow from the four counts: 6 decimals, 0 on a zero denominator."""

    def ratio(num: F.Column, den: F.Column) -> F.Column:
        return F.round(F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0)), 6)

    return {
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn),
        "f1_score": ratio(2 * tp, 2 * tp + fp + fn),
        "false_positive_rate": ratio(fp, fp + tn),
        "anomaly_rate": ratio(tp + fp, tp + fp + fn + tn),
    }


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population-deviation scale of each training feature (scale 1 if constant)."""
    return scaler_statistics(feature_table_frame(spark, data_dir))


def scaler_statistics(features: DataFrame) -> DataFrame:
    present = features.select(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])
    stats = present.agg(*[F.struct(F.avg(f).alias("mean"), F.stddev_pop(f).alias("_sd"), F.count(F.lit(1)).alias("_n")).alias(f) for f in FEATURES])
    rows = [F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"), F.col(f)["mean"].alias("mean"), F.col(f)["_sd"].alias("_sd")) for i, f in enumerate(FEATURES)]
    stats = stats.filter(F.col(FEATURES[0])["_n"] > 0).select(F.inline(F.array(*rows)))
    return stats.select(
        "feature",
        "position",
        "mean",
        F.when(F.col("_sd").isNull() | (F.col("_sd") == 0), F.lit(1.0)).otherwise(F.col("_sd")).alias("scale"),
    )
