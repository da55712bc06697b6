"""Data-quality checks of the raw metric table, computed in one aggregate pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions.parsing import (
    is_infinite_text,
    is_missing,
    is_numeric_text,
    metric_value,
    reading_time,
)
from metricwatch.schema import BASE_METRICS, ENTITY, METRIC_RANGES, RAW_COLUMNS, TIME

REPORT_SCHEMA = "check string, column string, severity string, violations bigint"


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def quality_checks(raw: DataFrame) -> DataFrame:
    """One row per (check, column) with its severity and violation count.

    Checks of an absent column are skipped. Table-wide checks have an empty column name.
    """
    return _checks_and_rows(raw).drop("rows")


def _checks_and_rows(raw: DataFrame) -> DataFrame:
    """The checks; those of single cells also carry ``rows``, the table's row count, which is null for the others."""
    cols = set(raw.columns)
    specs: list[tuple[str, str, str, F.Column]] = []
    if TIME in cols:
        specs.append(("timestamps", TIME, "error", _count_if(reading_time(TIME).isNull())))
    if ENTITY in cols:
        specs.append(("server_id", ENTITY, "error", _count_if(F.col(ENTITY).isNull())))
    for m in BASE_METRICS:
        if m not in cols:
            continue
        lo, hi = METRIC_RANGES[m]
        value = metric_value(m)
        specs.append(("numeric", m, "error", _count_if(~is_missing(m) & ~is_numeric_text(m))))
        specs.append(("finite", m, "error", _count_if(is_infinite_text(m))))
        specs.append(("missing", m, "warning", _count_if(is_missing(m) | ~is_numeric_text(m))))
        specs.append(("below_min", m, "error", _count_if(value < lo)))
        if hi is not None:
            specs.append(("above_max", m, "error", _count_if(value > hi)))
    if {"avg_latency_ms", "p95_latency_ms"} <= cols:
        order = metric_value("p95_latency_ms") < metric_value("avg_latency_ms")
        specs.append(("latency_order", "", "error", _count_if(order)))

    counts = raw.agg(F.count(F.lit(1)).alias("rows"), *[agg.alias(f"c{i}") for i, (_, _, _, agg) in enumerate(specs)])
    rows = F.array(
        *[
            F.struct(
                F.lit(check).alias("check"),
                F.lit(column).alias("column"),
                F.lit(severity).alias("severity"),
                F.col(f"c{i}").cast("bigint").alias("violations"),
            )
            for i, (check, column, severity, _) in enumerate(specs)
        ]
    )
    checks = counts.select(F.inline(rows), "rows")

    present = [c for c in RAW_COLUMNS if c in cols]
    repeats = {"duplicate_rows": F.coalesce(F.sum("_repeats"), F.lit(0))}
    groups = raw.groupBy(*present).agg((F.count(F.lit(1)) - 1).alias("_repeats"))
    if {TIME, ENTITY} <= cols:
        # the readings of one event are counted from the distinct rows, so the table is read once for both checks
        groups = groups.groupBy(TIME, ENTITY).agg(F.sum("_repeats").alias("_repeats"), (F.count(F.lit(1)) - 1).alias("_others"))
        repeats["duplicate_events"] = F.coalesce(F.sum(F.col("_repeats") + F.col("_others")), F.lit(0))
    violations = [
        F.struct(F.lit(check).alias("check"), F.lit("").alias("column"), F.lit("warning").alias("severity"), F.col(check).cast("bigint").alias("violations"))
        for check in repeats
    ]
    repeated = groups.agg(*[n.alias(check) for check, n in repeats.items()]).select(F.inline(F.array(*violations)))
    return checks.unionByName(repeated, allowMissingColumns=True)


def quality_report(raw: DataFrame) -> DataFrame:
    """The checks with the table's row count and the overall verdict (no error above 0)."""
    errors = F.count_if((F.col("severity") == "error") & (F.col("violations") > 0))
    # windows over the few dozen checks: an aggregate beside them would read the table again
    every = Window.partitionBy()
    return _checks_and_rows(raw).select(
        "check", "column", "severity", "violations", (errors.over(every) == 0).alias("valid"), F.max("rows").over(every).alias("rows")
    )


def structure_checks(raw: DataFrame) -> DataFrame:
    """Errors of the table as a whole: each required column that is absent, and a table without rows."""
    required = [TIME, ENTITY, *BASE_METRICS]
    absent = [("missing_column", c, "error", 0 if c in raw.columns else 1) for c in required]
    return raw.sparkSession.createDataFrame([*absent, ("empty_table", "", "error", int(raw.isEmpty()))], REPORT_SCHEMA)


class DataQualityError(ValueError):
    """Raised by a strict run when a quality check reports errors."""


def enforce_quality(report: DataFrame) -> None:
    """Fail when any error-severity check has violations (the report is small)."""
    failing = report.filter((F.col("severity") == "error") & (F.col("violations") > 0)).collect()
    if failing:
        detail = "; ".join(f"{r['check']}({r['column']}): {r['violations']}" for r in failing)
        raise DataQualityError(f"data-quality errors: {detail}")
