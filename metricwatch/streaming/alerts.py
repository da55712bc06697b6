"""Alert transitions over a stream of scraped samples.

New samples are appended to a table, each exactly once. The alert rules are then evaluated over
that table by the same code as in the batch job, so late samples count and both always agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricwatch.operators.alerting import transitions
from metricwatch.plans.service import alert_episodes
from metricwatch.session import configure_session, job_dir
from metricwatch.streaming.sources import land, table_stream


def stream_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pending, firing and resolved transitions of the four rules over all samples that have arrived."""
    configure_session(spark)
    out_dir = out_dir or job_dir(spark, "stream_alerts", data_dir)
    samples = table_stream(spark, data_dir, "metric_samples").select("scraped_at", "instance", "metric", "labels", "value")
    return transitions(alert_episodes(land(samples, out_dir, "samples")))
