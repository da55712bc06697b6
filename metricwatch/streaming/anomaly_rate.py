"""Rolling anomaly share of the last 100 predictions over the prediction log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.plans.predictions import rolling_anomaly_rate_frame
from metricwatch.session import configure_session, job_dir
from metricwatch.streaming.sources import run_to_end, table_stream

WINDOW = 100


def stream_anomaly_rate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The anomaly share after each log row.

    Each micro-batch is computed by the distributed batch operator over its rows and the 99
    before them, which the previous micro-batch left. A repeated micro-batch overwrites its output.
    """
    configure_session(spark)
    out_dir = out_dir or job_dir(spark, "stream_anomaly_rate", data_dir)

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if batch_id:
            earlier = batch.sparkSession.read.parquet(f"{out_dir}/last_rows/batch={batch_id - 1}")
            rows = rows.unionByName(earlier)
        rates = rolling_anomaly_rate_frame(rows, WINDOW)
        if batch_id:
            rates = rates.join(F.broadcast(earlier.select("log_id")), "log_id", "left_anti")
        rates.write.mode("overwrite").parquet(f"{out_dir}/rates/batch={batch_id}")
        last = rows.orderBy(F.col("log_id").desc()).limit(WINDOW - 1)
        last.write.mode("overwrite").parquet(f"{out_dir}/last_rows/batch={batch_id}")

    query = (
        table_stream(spark, data_dir, "prediction_log")
        .select("log_id", "prediction")
        .writeStream.option("checkpointLocation", f"{out_dir}/checkpoints/rates")
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.parquet(f"{out_dir}/rates").select("log_id", "anomaly_rate")
