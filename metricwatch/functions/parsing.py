"""Lenient parsing of landed text cells, written as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricwatch.schema import NULL_TOKENS

# A signed decimal number with an optional exponent, e.g. "12", "-0.5", "1e-3".
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Signed infinity.
INFINITY_PATTERN = r"^(?i)[+-]?inf(inity)?$"
# The two accepted reading-time layouts: with "T" and "Z", or with a space.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z| [0-9]{2}:[0-9]{2}:[0-9]{2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when a cell is null or, trimmed, one of the missing-value tokens (any case)."""
    c = _col(c)
    return c.isNull() | F.lower(F.trim(c)).isin(NULL_TOKENS)


def is_numeric_text(c: str | Column) -> Column:
    """True when the trimmed cell is a signed decimal number or a signed infinity."""
    t = F.trim(_col(c))
    return t.rlike(NUMBER_PATTERN) | t.rlike(INFINITY_PATTERN)


def is_infinite_text(c: str | Column) -> Column:
    return F.coalesce(F.trim(_col(c)).rlike(INFINITY_PATTERN), F.lit(False))


def metric_value(c: str | Column) -> Column:
    """The cell as a double: numbers and infinities parse, everything else is null."""
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .when(t.rlike(INFINITY_PATTERN), F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


def reading_time(c: str | Column) -> Column:
    """Parse a reading time given as ``YYYY-MM-DDThh:mm:ssZ`` or ``YYYY-MM-DD hh:mm:ss`` (UTC).

    Anything else, including impossible calendar dates, is null. The session's time zone is UTC, so the
    zone letter, which is slow to parse, is left out.
    """
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.substr(1, 19).try_cast("timestamp"))


def label_value(c: str | Column) -> Column:
    """A label as an integer: numeric text truncated toward zero, anything else 0."""
    v = metric_value(c)
    parsed = F.when(F.abs(v) < F.lit(2.0**31), v.cast("int")).otherwise(F.lit(0))
    # nearly all labels are one digit, which needs no pattern
    return F.when(_col(c) == "0", F.lit(0)).when(_col(c) == "1", F.lit(1)).otherwise(parsed)


def normalized_label(c: str | Column) -> Column:
    """Prediction or risk labels compare after trimming and lower-casing."""
    return F.lower(F.trim(_col(c)))
