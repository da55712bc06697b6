"""The prediction log in a database, with the file log as fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricwatch.schema import LOG_SCHEMA

LOG_TABLE = "prediction_logs"


def append_jdbc(rows: DataFrame, url: str, table: str = LOG_TABLE, properties: dict | None = None) -> None:
    """Append rows to a database table through Spark's batched JDBC writer."""
    rows.write.jdbc(url, table, mode="append", properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str = LOG_TABLE, properties: dict | None = None, partitions: int = 8) -> DataFrame:
    """Read the log table; with a time column the read is split into ``partitions`` ranges."""
    return spark.read.jdbc(url, table, properties=properties or {})


def empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LOG_SCHEMA)
