"""Service metrics derived from request events: counters, rates and latency histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Upper bounds of the latency histogram, in seconds (the last is +Inf).
LATENCY_BOUNDS = [0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, float("inf")]


def floor_time(col: str, seconds: int) -> F.Column:
    """Start of the ``seconds``-wide bucket holding the time (aligned to the epoch)."""
    micros = F.unix_micros(F.col(col))
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def cumulative_by_time(df: DataFrame, time_col: str, cols: list[str]) -> DataFrame:
    """Running totals of ``cols`` in time order, in two levels so no task holds every row.

    Totals per day are accumulated over the (small) day table; each row then adds its
    running sum within its day.
    """
    d = df.withColumn("_day", F.date_trunc("day", F.col(time_col)))
    days = d.groupBy("_day").agg(*[F.sum(c).alias(f"_d_{c}") for c in cols])
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_day", *[F.coalesce(F.sum(f"_d_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols])
    within = Window.partitionBy("_day").orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.join(days, "_day")
    return d.select(
        *[c for c in df.columns if c not in cols],
        *[(F.col(f"_o_{c}") + F.sum(c).over(within)).cast("bigint").alias(c) for c in cols],
    )


def histogram_rows(events: DataFrame, window_col: str, seconds_col: str) -> DataFrame:
    """Cumulative counts at each latency bound per window, plus sum and count."""
    aggs = [F.count_if(F.col(seconds_col) <= le).alias(f"_le{i}") for i, le in enumerate(LATENCY_BOUNDS)]
    grouped = events.groupBy(window_col).agg(*aggs, F.sum(seconds_col).alias("sum_seconds"), F.count(F.lit(1)).alias("count"))
    rows = F.array(*[F.struct(F.lit(le).alias("le"), F.col(f"_le{i}").alias("cumulative_count")) for i, le in enumerate(LATENCY_BOUNDS)])
    return grouped.select(window_col, F.inline(rows), "sum_seconds", "count")


def bucket_quantile(q: float, counts: list[F.Column], bounds: list[float] = LATENCY_BOUNDS) -> F.Column:
    """Histogram quantile from cumulative bucket counts (one column per bound; last is +Inf).

    Rank = q * total; the first bucket whose count reaches the rank is interpolated from its
    lower bound (0 for the first); the +Inf bucket returns the highest finite bound. Null when
    there are no observations.
    """
    total = counts[-1].cast("double")
    rank = F.lit(q) * total
    finite = [b for b in bounds if b != float("inf")]
    result = F.when(total.isNull() | (total <= 0), F.lit(None).cast("double"))
    for i, upper in enumerate(bounds):
        hit = counts[i].cast("double") >= rank
        if upper == float("inf"):
            result = result.when(hit, F.lit(finite[-1]))
            continue
        lower = 0.0 if i == 0 else bounds[i - 1]
        c_lo = F.lit(0.0) if i == 0 else counts[i - 1].cast("double")
        c_hi = counts[i].cast("double")
        result = result.when(hit, F.lit(lower) + F.lit(upper - lower) * (rank - c_lo) / (c_hi - c_lo))
    return result
