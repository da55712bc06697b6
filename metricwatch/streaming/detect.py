"""Streaming request scoring: validate, score and log each arriving request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricwatch.operators.admission import admit_and_score
from metricwatch.plans.requests import SCORED_REQUEST_COLUMNS
from metricwatch.schema import LOG_COLUMNS
from metricwatch.session import configure_session, job_dir
from metricwatch.streaming.sources import run_to_end, table_stream

SINK_COLUMNS = SCORED_REQUEST_COLUMNS + [c for c in LOG_COLUMNS if c not in SCORED_REQUEST_COLUMNS and c != "timestamp"]


def start_detect(requests: DataFrame, out_dir: str, available_now: bool = True):
    """Start the two sinks: accepted rows (the log, by date) and rejected rows (quarantine).

    File sinks with checkpoints give exactly-once output across restarts.
    """
    scored = admit_and_score(requests).select(*SINK_COLUMNS)
    accepted = scored.filter("accepted").withColumn("date", F.to_date("received_at"))
    rejected = scored.filter(~F.col("accepted"))

    def sink(df, name, partition=None):
        w = df.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/checkpoints/{name}").outputMode("append")
        if partition:
            w = w.partitionBy(partition)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start(f"{out_dir}/{name}")

    return sink(accepted, "accepted", "date"), sink(rejected, "quarantine")


def read_detect_output(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """Accepted and rejected rows written so far; either may have none yet."""
    accepted = spark.read.schema(schema).parquet(f"{out_dir}/accepted").select(*SCORED_REQUEST_COLUMNS)
    rejected = spark.read.schema(schema).parquet(f"{out_dir}/quarantine").select(*SCORED_REQUEST_COLUMNS)
    return accepted.unionByName(rejected)


def stream_detect(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the request stream to its end (resuming from the checkpoint) and return all output."""
    configure_session(spark)
    out_dir = out_dir or job_dir(spark, "stream_detect", data_dir)
    requests = table_stream(spark, data_dir, "detect_requests")
    run_to_end(*start_detect(requests, out_dir))
    return read_detect_output(spark, out_dir, admit_and_score(requests).select(*SINK_COLUMNS).schema)
