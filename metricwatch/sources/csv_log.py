"""The CSV file backend of the prediction log, in its current or legacy layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.schema import BASE_METRICS, LEGACY_LOG_COLUMNS, LOG_COLUMNS

# A comma that is not inside a double-quoted field.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def line_kinds(lines: DataFrame) -> DataFrame:
    """Classify each line: header, blank, current (13 fields), legacy (12) or bad; count fields."""
    line = F.col("line")
    fields = F.size(F.split(line, FIELD_SEPARATOR, -1))
    blank = F.coalesce(F.trim(line) == "", F.lit(True))
    kind = (
        F.when(blank, F.lit("blank"))
        .when(line.startswith("timestamp,"), F.lit("header"))
        .when(fields == len(LOG_COLUMNS), F.lit("current"))
        .when(fields == len(LEGACY_LOG_COLUMNS), F.lit("legacy"))
        .otherwise(F.lit("bad"))
    )
    return lines.withColumns({"kind": kind, "fields": F.when(blank, F.lit(0)).otherwise(fields).cast("int")})


def _typed(parsed: F.Column, names: list[str]) -> list[F.Column]:
    out = []
    for name in LOG_COLUMNS:
        if name not in names:
            out.append(F.lit("").alias(name))
            continue
        c = parsed[name]
        if name == "timestamp":
            out.append(c.try_cast("timestamp").alias(name))
        elif name in BASE_METRICS or name == "anomaly_score":
            out.append(c.try_cast("double").alias(name))
        else:
            # the CSV reader gives null for an empty field
            out.append(F.coalesce(c, F.lit("")).alias(name))
    return out


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Rows of both layouts in the current 13 columns; a legacy row gets an empty request id.

    Headers, blank lines and rows of any other width are dropped.
    """
    kinds = line_kinds(lines).filter(F.col("kind").isin("current", "legacy"))
    opts = {"quote": '"', "escape": '"'}
    current_schema = ", ".join(f"`{c}` string" for c in LOG_COLUMNS)
    legacy_schema = ", ".join(f"`{c}` string" for c in LEGACY_LOG_COLUMNS)
    cur = F.from_csv(F.col("line"), current_schema, opts)
    leg = F.from_csv(F.col("line"), legacy_schema, opts)
    current = kinds.filter(F.col("kind") == "current").select("line_no", *_typed(cur, LOG_COLUMNS))
    legacy = kinds.filter(F.col("kind") == "legacy").select("line_no", *_typed(leg, LEGACY_LOG_COLUMNS))
    return current.unionByName(legacy)


def to_csv_lines(log: DataFrame) -> DataFrame:
    """Rows in the current layout as CSV text (values with commas or quotes are quoted)."""
    cols = [F.col(c).cast("string") if c != "timestamp" else F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") for c in LOG_COLUMNS]
    return log.select(F.to_csv(F.struct(*[c.alias(n) for c, n in zip(cols, LOG_COLUMNS)])).alias("line"))
