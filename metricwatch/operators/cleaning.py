"""Repair-mode cleaning of raw metric rows into a typed metric table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.parsing import label_value, metric_value, reading_time
from metricwatch.operators.quantiles import column_quantiles
from metricwatch.schema import BASE_METRICS, ENTITY, LABEL, METRIC_RANGES, TIME

CLEAN_COLUMNS = ["line_id", TIME, ENTITY, *BASE_METRICS, LABEL]


def drop_keyless_rows(raw: DataFrame) -> DataFrame:
    """Parse the reading time; drop rows without a parseable time or a server id. Unlabelled tables get the label 0."""
    if LABEL not in raw.columns:
        raw = raw.withColumn(LABEL, F.lit("0"))
    return raw.withColumn("_ts", reading_time(TIME)).filter(F.col("_ts").isNotNull() & F.col(ENTITY).isNotNull())


def drop_duplicate_rows(parsed: DataFrame) -> DataFrame:
    """Keep one row per (time, server, raw value texts), the one with the smallest line id.

    Aggregating with ``min`` combines copies map-side, so a heavily copied row costs
    nothing extra in the shuffle.
    """
    key = ["_ts", ENTITY, *BASE_METRICS, LABEL]
    return parsed.groupBy(*key).agg(F.min("line_id").alias("line_id"))


def typed_metrics(rows: DataFrame) -> DataFrame:
    """Metric texts to doubles: missing, non-numeric and infinite cells become null."""
    parsed = rows.withColumns({m: metric_value(m) for m in BASE_METRICS} | {LABEL: label_value(LABEL)})
    finite = {m: F.when(F.abs(m) < F.lit(float("inf")), F.col(m)) for m in BASE_METRICS}
    return parsed.withColumns(finite).withColumnRenamed("_ts", TIME)


def metric_medians(typed: DataFrame) -> DataFrame:
    """One row with each metric's exact median over its non-null values (0 if none)."""
    medians = column_quantiles(typed, BASE_METRICS, 0.5)
    row = [F.lit(medians[m] if medians[m] is not None else 0.0).alias(f"_med_{m}") for m in BASE_METRICS]
    return typed.sparkSession.range(1).select(*row)


def fill_and_clip(typed: DataFrame, fallback: dict[str, Column]) -> DataFrame:
    """Fill null metrics with their fallback, then clamp to the legal ranges."""
    filled = {}
    for m in BASE_METRICS:
        lo, hi = METRIC_RANGES[m]
        v = F.greatest(F.coalesce(F.col(m), fallback[m]), F.lit(lo))
        if hi is not None:
            v = F.least(v, F.lit(hi))
        filled[m] = v
    return typed.withColumns(filled)


def impute_and_clip(typed: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill nulls with the medians (taken before clipping), then clamp to the legal ranges."""
    med = medians.first()  # one row of six medians: they enter the plan as literals
    return fill_and_clip(typed, {m: F.lit(med[f"_med_{m}"]).cast("double") for m in BASE_METRICS})


def clean_readings(raw: DataFrame, stage=None) -> DataFrame:
    """Raw metric rows to one typed, deduplicated, imputed and clipped row per reading.

    ``stage`` may materialize the typed, deduplicated rows (e.g. as a written table), which
    both the median pass and the imputation read.
    """
    typed = typed_metrics(drop_duplicate_rows(drop_keyless_rows(raw)))
    if stage is not None:
        typed = stage(typed)
    return impute_and_clip(typed, metric_medians(typed)).select(*CLEAN_COLUMNS)
