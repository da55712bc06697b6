"""Exact quantiles and medians that never sort a whole group in one task.

``percentile`` keeps every distinct value of a group in one buffer, and a global median
is a single group. Instead, order statistics are selected: a quantile sketch gives a narrow
range of values around each wanted rank. One pass then counts how often each value within
these ranges occurs, and how many values lie between them. Running totals of these few
counts lead to the value at each rank. The result is exact: a rank that the sketch missed
is looked up again among all values of its group.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.operators.keys import join_null_safe
from metricwatch.session import stage

EXACT_GROUP_ROWS = 2_000_000
SPLIT_POINTS = 4_000  # a range reaches over 1 / SPLIT_POINTS of the group's values to either side of its rank
SAMPLE_ROWS = 1_000_000
SAMPLE_MARGIN = 0.004  # eight standard errors of a median's rank in a sample of that size


def _select_ranks(values: DataFrame, ranges: DataFrame, targets: DataFrame, group_cols: list[str], n_ranges: int) -> DataFrame:
    """Value at 0-based rank ``_r`` of ``_v`` within each group, for the targets that lie in one of the group's ranges.

    ``values``: group_cols + ``_v``; ``targets``: group_cols + ``_r``; ``ranges``: group_cols + ``_low`` and ``_high``,
    the ascending bounds of ``n_ranges`` ranges, or null for groups in which every value is counted.
    """
    v, low, high = F.col("_v"), F.col("_low"), F.col("_high")
    inside = reduce(or_, [(v >= low[i]) & (v <= high[i]) for i in range(n_ranges)], low.isNull())
    # values between two ranges are counted together ahead of the next one; those above the last range don't matter
    next_range = F.coalesce(*[F.when(v < low[i], low[i]) for i in range(n_ranges)])
    placed = join_null_safe(values, ranges, group_cols).select(*group_cols, inside.alias("_inside"), F.when(inside, v).otherwise(next_range).alias("_value"))
    counts = placed.filter("_value is not null").groupBy(*group_cols, "_value", "_inside").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group_cols).orderBy("_value", "_inside").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0))).filter("_inside")
    found = join_null_safe(counts, targets, group_cols).filter("_r >= _before and _r < _before + _c")
    return found.select(*group_cols, "_r", "_value")


def grouped_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    probs: list[float],
    median_style: bool = False,
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value_col`` per group (NumPy's default method).

    Returns group_cols + ``_p`` (index into ``probs``) + ``quantile``. Nulls and NaN are
    ignored; a group with no values is absent. When every group is small enough, Spark's
    exact ``percentile`` aggregate answers in one pass; otherwise ranks are looked up
    in narrow ranges (see :func:`_select_ranks`). With ``median_style`` a midpoint is the mean of
    the two middle values, as a median is usually defined.
    """
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    counts = values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    largest = counts.agg(F.max("_n")).first()[0] or 0
    if largest <= EXACT_GROUP_ROWS:
        exact = values.groupBy(*group_cols).agg(F.percentile("_v", F.array(*[F.lit(float(p)) for p in probs])).alias("_q"))
        return exact.select(*group_cols, F.posexplode("_q").alias("_p", "quantile"))

    # one row per group: its size and, unless it is small enough to count every value, the ranges around the wanted ranks
    ordered, width = sorted(float(p) for p in probs), 1 / SPLIT_POINTS
    bounds = [max(p - width, 0.0) for p in ordered] + [min(p + width, 1.0) for p in ordered]
    sketch = F.percentile_approx("_v", bounds, 4 * SPLIT_POINTS)
    groups = stage(values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"), sketch.alias("_q")))
    bound = [F.when(F.col("_n") > 4 * SPLIT_POINTS, F.slice("_q", start, len(probs))) for start in (1, len(probs) + 1)]
    ranges = groups.select(*group_cols, bound[0].alias("_low"), bound[1].alias("_high"))

    # NumPy's virtual index for the linear method: n*q + (1 - q) - 1
    h = (F.col("_n") * F.col("_prob") + (F.lit(1.0) - F.col("_prob"))) - F.lit(1.0)
    # one row per (group, probability): a group-sized table, never the data
    positions = groups.select(*group_cols, "_n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_p", "_prob")).withColumn("_h", h)
    positions = positions.withColumns({"_lo": F.floor("_h").cast("long"), "_hi": F.ceil("_h").cast("long")})
    targets = positions.select(*group_cols, F.explode(F.array("_lo", "_hi")).alias("_r")).distinct()
    picked = stage(_select_ranks(values, ranges, targets, group_cols, len(probs)))
    missed = stage(join_null_safe(targets, picked, [*group_cols, "_r"], "left_anti"))
    if not missed.isEmpty():
        everything = missed.select(*group_cols).distinct().withColumns({c: F.lit(None).cast("array<double>") for c in ("_low", "_high")})
        picked = picked.unionByName(stage(_select_ranks(values, everything, missed, group_cols, len(probs))))
    lo = picked.withColumnsRenamed({"_r": "_lo", "_value": "_a"})
    hi = picked.withColumnsRenamed({"_r": "_hi", "_value": "_b"})
    out = join_null_safe(positions, lo, group_cols + ["_lo"], "left")
    out = join_null_safe(out, hi, group_cols + ["_hi"], "left")
    t = F.col("_h") - F.col("_lo")
    a, b = F.col("_a"), F.col("_b")
    diff = b - a
    lerp = F.when(t >= 0.5, b - diff * (1 - t)).otherwise(a + diff * t)
    if median_style:
        lerp = F.when(t == 0.5, (a + b) / 2).otherwise(lerp)
    value = F.when(F.col("_lo") == F.col("_hi"), a).otherwise(lerp)
    return out.select(*group_cols, "_p", value.alias("quantile"))


def grouped_medians(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    q = grouped_quantiles(df, group_cols, value_col, [0.5], median_style=True)
    return q.select(*group_cols, F.col("quantile").alias("median"))


def column_quantiles(df: DataFrame, columns: list[str], prob: float) -> dict[str, float | None]:
    """The exact quantile of each column over its values that are neither null nor NaN; None for a column without any.

    A sample shows in which narrow range the wanted rank lies. Then all values are counted: those below the range, and each one inside.
    If a range misses its rank, that column is looked up with :func:`grouped_quantiles`.
    """
    values = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in columns])
    exact = values.agg(*[F.percentile(c, F.lit(float(prob))).alias(c) for c in columns])
    rows = df.count()
    if rows <= EXACT_GROUP_ROWS:
        return exact.first().asDict()

    bounds = F.array(*[F.lit(min(max(prob + side * SAMPLE_MARGIN, 0.0), 1.0)) for side in (-1, 1)])
    sample = values.withColumn("_pick", F.rand(0)).filter(F.col("_pick") < SAMPLE_ROWS / rows)
    ranges = sample.agg(*[F.percentile_approx(c, bounds, 4 * SPLIT_POINTS).alias(c) for c in columns]).first()
    ranges = {c: ranges[c] for c in columns if ranges[c]}
    if not ranges:  # hardly any values, if any
        return exact.first().asDict()
    below, inside = {}, []
    for c, (low, high) in ranges.items():
        below[c] = F.count_if(F.col(c) < low)
        inside.append(F.struct(F.lit(c).alias("_column"), F.when(F.col(c).between(low, high), F.col(c)).alias("_value")))
    totals = values.agg(F.struct(*[F.count(c).alias(c) for c in columns]), F.struct(*[n.alias(c) for c, n in below.items()]))
    sizes, below = totals.first()
    counts = values.select(F.inline(F.array(*inside))).filter("_value is not null").groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy("_column").orderBy("_value")
    counts = counts.withColumn("_upto", F.sum("_c").over(upto)).transform(stage)

    wanted = {}  # the two neighbouring ranks of each column, counted from 0
    for c in ranges:
        h = sizes[c] * prob + (1.0 - prob) - 1.0
        wanted[c] = (math.floor(h), math.ceil(h), h - math.floor(h))
    at = lambda c, rank: (F.col("_column") == c) & F.lit(rank - below[c]).between(F.col("_upto") - F.col("_c"), F.col("_upto") - 1)
    picked = counts.agg(*[F.max(F.when(at(c, wanted[c][i]), F.col("_value"))).alias(f"{i}{c}") for c in ranges for i in (0, 1)]).first()
    found = {}
    for c in columns:
        low, high = (picked[f"0{c}"], picked[f"1{c}"]) if c in ranges else (None, None)
        if low is not None and high is not None:
            found[c] = low if low == high else (1 - wanted[c][2]) * low + wanted[c][2] * high
        else:
            row = grouped_quantiles(values.select(F.lit(1).alias("_all"), c), ["_all"], c, [prob], median_style=prob == 0.5).first()
            found[c] = row["quantile"] if row else None
    return found


def decile_grid(bins: int = 10) -> list[float]:
    """Probabilities 0, 1/bins, ..., 1 as NumPy's ``linspace`` produces them."""
    step = 1.0 / bins
    grid = [i * step for i in range(bins + 1)]
    grid[-1] = 1.0
    return [float(x) for x in grid]

