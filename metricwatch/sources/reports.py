"""Writers for reports and tables in the shared output folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.operators.keys import join_null_safe
from metricwatch.sources.tables import read_written


def write_report(report: DataFrame, path: str) -> None:
    """Save a (small) report as JSON lines, replacing the previous report at ``path``."""
    report.coalesce(1).write.mode("overwrite").json(path)


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite", file_format: str = "parquet"
) -> None:
    """Write a table, optionally partitioned (e.g. by date for pruning)."""
    writer = df.write.format(file_format).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_table(df: DataFrame, table_dir: str, partition_by: list[str] | None = None, file_format: str = "parquet") -> DataFrame:
    """Make ``df`` the content of a table and return it as written.

    The rows go to a folder of their own, which then becomes the current one. A run that
    stops halfway leaves the earlier content in place, and so do readers that are under way.
    """
    spark, folder = df.sparkSession, uuid.uuid4().hex
    write_table(df, f"{table_dir}/contents/{folder}", partition_by, file_format=file_format)
    entry = spark.createDataFrame([(folder,)], "folder string").withColumn("written_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").json(f"{table_dir}/log")
    reader = spark.read if file_format == "parquet" else spark.read.schema(df.schema)
    return reader.format(file_format).load(f"{table_dir}/contents/{folder}")


def replace_report(report: DataFrame, report_dir: str) -> DataFrame:
    """Make ``report`` (a small table) the current report, as one file of JSON lines, and return it as written."""
    return replace_table(report.coalesce(1), report_dir, file_format="json")


def current_table(spark: SparkSession, table_dir: str, file_format: str = "parquet") -> DataFrame | None:
    """The content that :func:`replace_table` or :func:`replace_report` (``json``) wrote last; None before the first."""
    newest = read_written(spark, f"{table_dir}/log", "folder string, written_at timestamp", "json").orderBy(F.col("written_at").desc()).first()
    return spark.read.format(file_format).load(f"{table_dir}/contents/{newest['folder']}") if newest else None


def append_new_rows(rows: DataFrame, table_dir: str, keys: list[str] | None = None) -> None:
    """Append ``rows`` to a table kept by ``date``, except those that it holds already: equal in all columns, or in ``keys``.

    Without ``keys``, copies count: a row given three times is there three times afterwards. So a run that is repeated, or taken up after it
    failed, doubles nothing. Only the stored days between the first and the last of ``rows`` are read.
    """
    first, last = rows.agg(F.min("date"), F.max("date")).first()
    stored = read_written(rows.sparkSession, table_dir, rows.schema).select(*rows.columns)
    stored = stored.filter(F.col("date").isNull() | F.col("date").between(F.lit(first), F.lit(last)))
    new = join_null_safe(rows, stored.select(*keys), keys, "left_anti") if keys else rows.exceptAll(stored)
    write_table(new.hint("rebalance", "date"), table_dir, ["date"], mode="append")
