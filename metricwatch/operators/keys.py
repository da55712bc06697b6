"""Small join helpers used across operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other; keeps one copy of each key.

    In a full outer join a row found only on the right keeps its key values too.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    out = left.join(renamed, cond, how)
    if how.replace("_", "").lower() in ("full", "outer", "fullouter"):
        out = out.withColumns({k: F.coalesce(left[k], renamed[f"__r_{k}"]) for k in keys})
    return out.drop(*[f"__r_{k}" for k in keys])
