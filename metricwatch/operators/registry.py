"""Model registry over an append-only table of stage events (Candidate, Production, Rejected).

The registry holds one row per stage event of a model version, a table that grows by a few
rows per training run; its windows run over that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENT_SCHEMA = (
    "event_seq long, event_time timestamp, version string, stage string, "
    "metrics struct<precision:double, recall:double, f1_score:double, false_positive_rate:double>, training_rows long"
)
MIN_RECALL = 0.75
MAX_FALSE_POSITIVE_RATE = 0.1


def registry_state(events: DataFrame) -> DataFrame:
    """Production version after each event, and the version a promotion archived."""
    w_before = Window.orderBy("event_seq").rowsBetween(Window.unboundedPreceding, -1)
    w_upto = Window.orderBy("event_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prod = F.when(F.col("stage") == "Production", F.col("version"))
    d = events.withColumns(
        {
            "_before": F.last(prod, ignorenulls=True).over(w_before),
            "production_version": F.last(prod, ignorenulls=True).over(w_upto),
        }
    )
    archived = F.when(
        (F.col("stage") == "Production") & F.col("_before").isNotNull() & (F.col("_before") != F.col("version")),
        F.col("_before"),
    )
    return d.withColumn("archived_version", archived).drop("_before")


def gate_passes(f1, recall, fpr, incumbent, incumbent_f1) -> F.Column:
    """A candidate passes with no incumbent; else it needs a strictly higher F1, recall at least
    0.75 and a false-positive rate at most 0.1. Missing F1 or recall is 0, missing FPR is 1."""
    f1 = F.coalesce(f1, F.lit(0.0))
    recall = F.coalesce(recall, F.lit(0.0))
    fpr = F.coalesce(fpr, F.lit(1.0))
    beats = (f1 > F.coalesce(incumbent_f1, F.lit(0.0))) & (recall >= MIN_RECALL) & (fpr <= MAX_FALSE_POSITIVE_RATE)
    return F.when(incumbent.isNull(), F.lit(True)).otherwise(beats)


def candidate_metrics(events: DataFrame) -> DataFrame:
    """The metrics of each version's latest Candidate event."""
    cands = events.filter(F.col("stage") == "Candidate")
    return cands.groupBy("version").agg(F.max_by("metrics", "event_seq").alias("metrics"))


def promotion_gate(events: DataFrame) -> DataFrame:
    """For each Candidate event: the incumbent in production just before it, and the decision."""
    state = registry_state(events)
    w_before = Window.orderBy("event_seq").rowsBetween(Window.unboundedPreceding, -1)
    prod = F.when(F.col("stage") == "Production", F.col("version"))
    with_inc = state.withColumn("incumbent", F.last(prod, ignorenulls=True).over(w_before))
    cands = with_inc.filter(F.col("stage") == "Candidate")
    inc = candidate_metrics(events).select(F.col("version").alias("incumbent"), F.col("metrics").alias("_im"))
    joined = cands.join(F.broadcast(inc), "incumbent", "left")
    passed = gate_passes(
        F.col("metrics.f1_score"), F.col("metrics.recall"), F.col("metrics.false_positive_rate"), F.col("incumbent"), F.col("_im.f1_score")
    )
    return joined.select("event_seq", "version", "incumbent", passed.alias("passed"))


def production_version(events: DataFrame) -> str | None:
    """The version in production after the last event (the registry is small)."""
    row = registry_state(events).orderBy(F.col("event_seq").desc()).select("production_version").first()
    return row[0] if row else None


def version_stages(events: DataFrame) -> DataFrame:
    """``version, stage`` after the last event: Production for the version in force, Archived for those that were before."""
    current = production_version(events)
    latest = events.groupBy("version").agg(
        F.max_by("stage", "event_seq").alias("_latest"), F.max(F.col("stage") == "Production").alias("_served")
    )
    stage = F.when(F.col("version") == F.lit(current), F.lit("Production")).when(F.col("_served"), F.lit("Archived")).otherwise(F.col("_latest"))
    return latest.select("version", stage.alias("stage"))
