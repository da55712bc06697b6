"""Model features: 3-row rolling means per server and two interaction terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.operators.sequence import BUCKET, with_previous_rows, with_time_buckets
from metricwatch.schema import BASE_METRICS, ENTITY, FEATURES, TIME


def with_interactions(df: DataFrame) -> DataFrame:
    """``latency_error_interaction`` and ``traffic_error_pressure``."""
    return df.withColumns(
        {
            "latency_error_interaction": F.col("avg_latency_ms") * (F.lit(1.0) + F.col("error_rate")),
            "traffic_error_pressure": F.col("request_count") * (F.lit(1.0) + F.lit(10.0) * F.col("error_rate")),
        }
    )


def with_rolling_means(
    df: DataFrame,
    order_cols: list[str],
    key: str = ENTITY,
    metrics: list[str] = BASE_METRICS,
    target_rows: int = 200_000,
) -> DataFrame:
    """``<metric>_roll_mean_3``: mean over the row and up to two preceding rows of its key.

    Time gaps are ignored. The window runs per (key, time bucket) with the two rows before
    each bucket carried in, so one very large server still spreads over many tasks.
    """
    bucketed = with_time_buckets(df, [key], order_cols[0], target_rows=target_rows)
    d = with_previous_rows(bucketed, [key], order_cols, metrics, 2)
    h1, h2 = F.col("_has_prev1"), F.col("_has_prev2")
    n = F.lit(1.0) + h1.cast("double") + h2.cast("double")
    means = {}
    for m in metrics:
        p1, p2 = F.col(f"_prev1_{m}"), F.col(f"_prev2_{m}")
        total = (
            F.when(h2, (p2 + p1) + F.col(m))
            .when(h1, p1 + F.col(m))
            .otherwise(F.col(m))
        )
        means[f"{m}_roll_mean_3"] = total / n
    d = d.withColumns(means)
    drop = [BUCKET, "_has_prev1", "_has_prev2"] + [f"_prev{j}_{m}" for j in (1, 2) for m in metrics]
    return d.drop(*drop)


def feature_rows(clean: DataFrame, tie_breaker: str = "line_id") -> DataFrame:
    """All clean rows with their 14 features; rows ordered per server by time, then tie-breaker."""
    filled = clean.withColumns({m: F.coalesce(F.col(m), F.lit(0.0)) for m in BASE_METRICS})
    return with_interactions(with_rolling_means(filled, [TIME, tie_breaker]))


def point_feature_columns(df: DataFrame) -> DataFrame:
    """History-free features: absent metrics are 0 and each rolling mean is the metric itself."""
    out = df.withColumns({m: F.coalesce(F.col(m).cast("double"), F.lit(0.0)) for m in BASE_METRICS})
    out = out.withColumns({f"{m}_roll_mean_3": F.col(m) for m in BASE_METRICS})
    return with_interactions(out)


def feature_array(df: DataFrame, name: str = "features") -> DataFrame:
    return df.withColumn(name, F.array(*[F.col(f) for f in FEATURES]))
