"""As-of join: the latest earlier row of another table, within a time limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.operators.sequence import forward_fill, with_time_buckets


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    tie_breaker: str,
    values: list[str],
    within_seconds: int,
    target_rows: int = 200_000,
) -> DataFrame:
    """All rows of ``left`` with ``values`` of the latest row of ``right`` of the same ``key`` at or before their time.

    ``values`` are null if that row is more than ``within_seconds`` old, or if there is none. Of rows of
    ``right`` with equal times, the one with the largest ``tie_breaker`` counts. A null key matches nothing.

    Both tables are put in one order per key and the last row of ``right`` is carried forward. The
    order is cut into buckets of about ``target_rows`` rows for long keys, so no task gets a whole hot key,
    and no row meets more than one other.
    """
    found = F.struct(F.col(time_col).alias("at"), *values)
    history = right.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    history = history.select(key, time_col, F.lit(0).alias("_side"), F.col(tie_breaker).alias("_tie"), found.alias("_found"))
    rows = left.select(key, time_col, F.lit(1).alias("_side"), F.struct(*[F.col(c) for c in left.columns]).alias("_row"))
    both = with_time_buckets(rows.unionByName(history, allowMissingColumns=True), [key], time_col, target_rows)
    filled = forward_fill(both, [key], [time_col, "_side", "_tie"], "_found", "_latest").filter("_side = 1")
    age = F.unix_micros(F.col(time_col).cast("timestamp")) - F.unix_micros(F.col("_latest.at").cast("timestamp"))
    recent = F.when(age <= within_seconds * 1_000_000, F.col("_latest"))
    return filled.select("_row.*", *[recent[v].alias(v) for v in values])
