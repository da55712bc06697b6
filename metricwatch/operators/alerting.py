"""Alert rules over per-minute evaluations: hold durations, firing episodes and transitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AlertRule:
    name: str
    hold_minutes: int
    severity: str
    team: str


# The four alert rules: name, how long the condition must hold, severity and owning team.
ALERT_RULES = [
    AlertRule("HighAnomalyRate", 10, "warning", "ops"),
    AlertRule("PredictionApiLatencyHigh", 5, "warning", "ops"),
    AlertRule("PredictionApiErrorRateHigh", 5, "critical", "ops"),
    AlertRule("DataDriftDetected", 1, "warning", "mlops"),
]


def rules_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(r.name, r.hold_minutes, r.severity, r.team) for r in ALERT_RULES],
        "alertname string, hold_minutes int, severity string, team string",
    )


def condition_islands(evaluations: DataFrame) -> DataFrame:
    """Runs of consecutive true evaluations per (alertname, instance).

    ``evaluations``: alertname, instance, at (every minute of the span), active (boolean,
    null counts as false). Returns alertname, instance, started_at, ended_at (last true minute).
    A series has one row per minute of its span, so the window is bounded by the span.
    """
    true_rows = evaluations.filter(F.coalesce(F.col("active"), F.lit(False)))
    w = Window.partitionBy("alertname", "instance").orderBy("at")
    minute = F.floor(F.unix_micros("at") / 60_000_000)
    islands = true_rows.withColumn("_island", minute - F.row_number().over(w))
    return islands.groupBy("alertname", "instance", "_island").agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at")
    ).drop("_island")


def firing_episodes(islands: DataFrame, rules: DataFrame, last_eval: DataFrame) -> DataFrame:
    """Fires once the condition held for the rule's duration; resolves at the next false minute.

    ``last_eval``: instance, ``_last`` (the last evaluation time of the instance).
    """
    d = islands.join(F.broadcast(rules), "alertname").join(last_eval, "instance")
    fired = F.col("started_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("hold_minutes"))
    after = F.col("ended_at") + F.expr("INTERVAL 1 MINUTE")
    return d.withColumns(
        {
            "fired_at": F.when(fired <= F.col("ended_at"), fired),
            "resolved_at": F.when(after <= F.col("_last"), after),
        }
    )


def transitions(episodes: DataFrame) -> DataFrame:
    """State changes: pending at a run's start, firing after the hold, resolved after firing."""
    pending = episodes.select("alertname", "instance", F.col("started_at").alias("at"), F.lit("pending").alias("state"))
    fired = episodes.filter(F.col("fired_at").isNotNull())
    firing = fired.select("alertname", "instance", F.col("fired_at").alias("at"), F.lit("firing").alias("state"))
    resolved = fired.filter(F.col("resolved_at").isNotNull()).select(
        "alertname", "instance", F.col("resolved_at").alias("at"), F.lit("resolved").alias("state")
    )
    return pending.unionByName(firing).unionByName(resolved)
