"""Alert notifications as delivered to the retraining bridge (JSON payloads)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = (
    "receiver string, status string, groupLabels map<string,string>, "
    "alerts array<struct<status:string, labels:map<string,string>, startsAt:string, fingerprint:string>>, "
    "_corrupt_record string"
)


def _is_match(alert: F.Column, allow: list[str] | None) -> F.Column:
    firing = alert["status"] == "firing"
    if not allow:
        return F.coalesce(firing, F.lit(False))
    name = F.coalesce(F.try_element_at(alert["labels"], F.lit("alertname")), F.lit("unknown"))
    return F.coalesce(firing & name.isin(allow), F.lit(False))


def alert_elements(webhooks: DataFrame, allow: list[str] | None = None) -> DataFrame:
    """One row per alert element of each delivery, with its 0-based position.

    Payloads that are not JSON, or whose ``alerts`` is not a list, contribute no rows.
    Adds ``received`` (elements in the delivery), ``alertname`` (``unknown`` if missing),
    and ``matched``/``is_match``: firing alerts whose name is on ``allow`` (all if empty).
    """
    j = F.from_json("payload", PAYLOAD_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    parsed = webhooks.withColumn("_alerts", j["alerts"]).withColumn("received", F.coalesce(F.size("_alerts"), F.lit(0)))
    parsed = parsed.withColumn("received", F.greatest(F.col("received"), F.lit(0)))
    parsed = parsed.withColumn("matched", F.coalesce(F.size(F.filter("_alerts", lambda a: _is_match(a, allow))), F.lit(0)))
    parsed = parsed.withColumn("matched", F.greatest(F.col("matched"), F.lit(0)))
    alerts = parsed.select("received_at", "payload", "received", "matched", F.posexplode("_alerts").alias("position", "alert"))
    labels = F.col("alert.labels")
    return alerts.select(
        "received_at",
        "payload",
        F.col("position").cast("int").alias("position"),
        F.col("received").cast("int").alias("received"),
        F.col("matched").cast("int").alias("matched"),
        _is_match(F.col("alert"), allow).alias("is_match"),
        F.col("alert.status").alias("status"),
        F.coalesce(F.try_element_at(labels, F.lit("alertname")), F.lit("unknown")).alias("alertname"),
        F.try_element_at(labels, F.lit("severity")).alias("severity"),
        F.try_element_at(labels, F.lit("team")).alias("team"),
        F.try_element_at(labels, F.lit("instance")).alias("instance"),
        F.col("alert.startsAt").alias("starts_at"),
        F.col("alert.fingerprint").alias("fingerprint"),
    )
