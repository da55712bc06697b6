"""Judge saved forests before and after they serve: versions on the same readings, a candidate on the log, alarm cut-offs, serving skew."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.functions.parsing import normalized_label
from metricwatch.functions.scoring import with_heuristic_scores
from metricwatch.operators import registry
from metricwatch.operators.features import point_feature_columns
from metricwatch.plans.forests import ScaledForest, TrainedForest, flagged_by, load_forest, models_dir, saved_models, score_rows, training_features, version_forest
from metricwatch.plans.metrics import confusion_metrics, feature_table_frame, quality_rates
from metricwatch.plans.model import newest_forest, training_job
from metricwatch.plans.predictions import log_feature_frame
from metricwatch.schema import ENTITY, FEATURES, LABEL
from metricwatch.session import configure_session, stage
from metricwatch.sources.tables import read_table

def compare_forests(labelled: DataFrame, forests: dict[str, TrainedForest], production: str | None) -> DataFrame:
    """Quality of each version on all of ``labelled``, and whether it would replace the one in production.

    The gate compares the figures measured here. Without a version in production, or if it isn't among
    ``forests``, every version passes.
    """
    actual = F.col(LABEL) == 1
    counts = [F.count(F.lit(1)).alias("rows"), F.count_if(actual).alias("positives")]
    judged = flagged_by(labelled, forests, [LABEL]).groupBy("model_version")
    quality = stage(confusion_metrics(judged, F.coalesce(actual, F.lit(False)), F.col("flagged"), *counts))  # one row per version
    incumbent = quality.filter(F.col("model_version") == production).first()
    passed = registry.gate_passes(
        F.col("f1_score"), F.col("recall"), F.col("false_positive_rate"), F.lit(production if incumbent else None), F.lit(incumbent and incumbent["f1_score"])
    )
    return quality.select(
        "model_version",
        F.coalesce(F.col("model_version") == F.lit(production), F.lit(False)).alias("in_production"),
        *["rows", "positives", "precision", "recall", "f1_score", "false_positive_rate", "anomaly_rate"],
        passed.alias("passed"),
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model version judged on the same labelled readings.

    A version needs two rows of training features at least. One without a saved forest gets one first.
    """
    configure_session(spark)
    sizes = read_table(spark, data_dir, "reference_features").groupBy("model_version").count()
    versions = [r["model_version"] for r in sizes.filter("model_version is not null and count >= 2").collect()]  # one row per version
    forests = {v: version_forest(spark, data_dir, v) for v in versions}
    production = registry.production_version(read_table(spark, data_dir, "model_events"))
    return compare_forests(feature_table_frame(spark, data_dir).transform(stage), forests, production)


def replay(log: DataFrame, forest: TrainedForest) -> DataFrame:
    """Per day and logged version: the alarms in the log, those of ``forest``, and the difference both ways."""
    logged = F.coalesce(normalized_label("prediction") == "anomaly", F.lit(False))
    rows = point_feature_columns(log.withColumns({"date": F.to_date("timestamp"), "logged": logged, "logged_version": F.col("model_version")}))
    scored = score_rows(rows, forest, ["date", "logged", "logged_version"])
    alarm = F.col("prediction") == "anomaly"
    return (
        scored.groupBy("date", "logged_version")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("logged").alias("logged_anomalies"),
            F.count_if(alarm).alias("replayed_anomalies"),
            F.count_if(alarm & ~F.col("logged")).alias("added_alarms"),
            F.count_if(~alarm & F.col("logged")).alias("dropped_alarms"),
        )
        .withColumnRenamed("logged_version", "model_version")
    )


def candidate_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alarms that the forest of the newest training run would add to the prediction log or drop from it."""
    configure_session(spark)
    root = models_dir(spark, data_dir)
    trained = lambda: saved_models(spark, root).filter("origin = 'training run'").orderBy(F.col("trained_at").desc(), "model_id").first()
    model = trained()
    if model is None:
        training_job(spark, data_dir)
        model = trained()
    return replay(read_table(spark, data_dir, "prediction_log"), load_forest(spark, root, model))


def threshold_curve(scored: DataFrame) -> DataFrame:
    """Quality at each possible cut-off: all rows with a score at or below it are alarms.

    ``scored`` holds ``scorer``, ``anomaly_score`` (6 decimals) and the label. Rows are first counted per score, of which a scorer
    has at most about two million, so one ordered window per scorer is enough at any size.
    """
    hit = F.coalesce(F.col(LABEL) == 1, F.lit(False))
    steps = scored.groupBy("scorer", F.col("anomaly_score").alias("cutoff")).agg(F.count(F.lit(1)).alias("_n"), F.count_if(hit).alias("_hits"))
    so_far, whole = Window.partitionBy("scorer").orderBy("cutoff"), Window.partitionBy("scorer")
    sums = {"alarms": F.sum("_n").over(so_far), "tp": F.sum("_hits").over(so_far), "_rows": F.sum("_n").over(whole), "_positives": F.sum("_hits").over(whole)}
    curve = steps.withColumns(sums)
    alarms, tp, rows, positives = (F.col(c) for c in sums)
    rates = quality_rates(tp, alarms - tp, positives - tp, rows - positives - (alarms - tp))
    rates.pop("anomaly_rate")
    passes = (F.col("recall") >= registry.MIN_RECALL) & (F.col("false_positive_rate") <= registry.MAX_FALSE_POSITIVE_RATE)
    return curve.select("scorer", "cutoff", "alarms", "tp", *[rate.alias(name) for name, rate in rates.items()]).withColumn("passes_gate", passes)


def alarm_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the rule and of the newest saved forest on all labelled readings, at every possible alarm cut-off."""
    features = training_features(spark, data_dir)[1]
    forest = newest_forest(spark, data_dir, features)
    by_rule = with_heuristic_scores(features).select(F.lit("rule").alias("scorer"), "anomaly_score", LABEL)
    by_forest = score_rows(features, forest, [LABEL]).select(F.lit("forest").alias("scorer"), "anomaly_score", LABEL)
    return threshold_curve(by_rule.unionByName(by_forest))


def serving_skew(log: DataFrame, forest: TrainedForest) -> DataFrame:
    """Per server, how decisions change when rolling means are replaced by current values, as serving does."""
    sent = log.sparkSession.sparkContext.broadcast(ScaledForest(forest))

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(sent.value.scores(np.array(features.tolist(), dtype=float).reshape(-1, len(FEATURES))))

    vector = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in FEATURES])
    both = point_feature_columns(log_feature_frame(log).withColumn("_history", vector)).select(
        ENTITY, score(vector).alias("served"), score("_history").alias("history")
    )
    served, history = F.col("served") < 0, F.col("history") < 0
    return both.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(served).alias("served_anomalies"),
        F.count_if(history).alias("history_anomalies"),
        F.count_if(served != history).alias("flipped"),
        F.round(F.max(F.abs(F.col("served") - F.col("history"))), 6).alias("max_score_change"),
    )


def serving_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving skew of the newest saved forest over the prediction log."""
    forest = newest_forest(spark, data_dir)
    return serving_skew(read_table(spark, data_dir, "prediction_log"), forest)
