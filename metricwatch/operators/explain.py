"""Explanations of scores: the change when one feature takes its reference median."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.scoring import heuristic_score
from metricwatch.operators.forest import scaled_columns
from metricwatch.schema import FEATURES

# The rule reads these five features; the other nine have no impact on its score.
RULE_INPUTS = ["cpu_usage", "memory_usage", "error_rate", "avg_latency_ms", "p95_latency_ms"]


def substitution_impacts(points: DataFrame, medians: DataFrame) -> DataFrame:
    """Add ``impacts``: per feature (in order) a struct of feature, position, value, impact.

    ``points`` holds the 14 point features; ``medians`` is one row of ``_med_<feature>``.
    impact = score with the feature set to its median - the row's score (6 decimals).
    """
    med = medians.first()  # one row of 14 medians: they enter the plan as literals
    d = points
    base = heuristic_score()
    structs = []
    for i, f in enumerate(FEATURES):
        if f in RULE_INPUTS:
            args = {m: (F.lit(med[f"_med_{m}"]).cast("double") if m == f else F.col(m)) for m in RULE_INPUTS}
            swapped = heuristic_score(args["cpu_usage"], args["memory_usage"], args["error_rate"], args["avg_latency_ms"], args["p95_latency_ms"])
            impact = F.round(swapped - base, 6) + F.lit(0.0)
        else:
            impact = F.lit(0.0)
        structs.append(
            F.struct(
                (-F.abs(impact)).alias("_order"),
                F.lit(i + 1).alias("position"),
                F.lit(f).alias("feature"),
                F.col(f).cast("double").alias("value"),
                impact.alias("impact"),
            )
        )
    return d.withColumn("impacts", F.array(*structs))


def forest_impacts(points: DataFrame, medians: DataFrame, forest) -> DataFrame:
    """Each row's ``anomaly_score`` by a trained forest, and ``impacts`` as in :func:`substitution_impacts`, unrounded.

    ``points`` holds ``log_id`` and the 14 features; ``medians`` has one row per feature.
    Equal rows have equal explanations, and other features stay as they are when one is replaced.
    """
    known = {r["feature"]: r["median"] for r in medians.collect()}  # 14 rows
    one_row = points.sparkSession.createDataFrame([tuple(float(known.get(f) or 0.0) for f in FEATURES)], [*FEATURES])
    neutral = np.array(scaled_columns(one_row, forest.scaler).first(), dtype=float)
    arrays = points.sparkSession.sparkContext.broadcast(forest.arrays)
    offset = forest.offset
    scaled = scaled_columns(points.withColumn("value", F.array(*FEATURES)), forest.scaler).select("log_id", F.array(*FEATURES).alias("x"), "value")

    def explain(batches):
        for batch in batches:
            x = np.array(batch["x"].tolist(), dtype=float).reshape(len(batch), len(neutral))
            base = arrays.value.raw_score(x)
            impacts = np.zeros_like(x)
            for i, value in enumerate(neutral):
                changed = x.copy()
                changed[:, i] = value
                impacts[:, i] = arrays.value.raw_score(changed) - base
            yield batch[["log_id", "value"]].assign(anomaly_score=np.round(base - offset, 6) + 0.0, impact=list(impacts))

    scored = scaled.mapInPandas(explain, "log_id long, value array<double>, anomaly_score double, impact array<double>")
    structs = []
    for i, f in enumerate(FEATURES):
        impact, value = F.get("impact", F.lit(i)) + F.lit(0.0), F.get("value", F.lit(i))
        columns = {"_order": -F.abs(impact), "position": F.lit(i + 1), "feature": F.lit(f), "value": value, "impact": impact}
        structs.append(F.struct(*[c.alias(name) for name, c in columns.items()]))
    return scored.select("log_id", "anomaly_score", F.array(*structs).alias("impacts"))


def top_impacts(explained: DataFrame, keys: list[str], top_n: int = 8) -> DataFrame:
    """Top features by absolute impact (ties in feature order), one row per (key, rank)."""
    ranked = explained.select(*keys, F.slice(F.array_sort("impacts"), 1, top_n).alias("_top"))
    out = ranked.select(*keys, F.posexplode("_top").alias("_pos", "_i"))
    direction = (
        F.when(F.col("_i.impact") > 0, F.lit("raises_anomaly_risk"))
        .when(F.col("_i.impact") < 0, F.lit("lowers_anomaly_risk"))
        .otherwise(F.lit("neutral"))
    )
    return out.select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_i.feature").alias("feature"),
        F.col("_i.value").alias("value"),
        F.col("_i.impact").alias("impact"),
        direction.alias("direction"),
    )
