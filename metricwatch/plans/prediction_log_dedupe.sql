-- One log row per distinct content, the one with the smallest log_id.
SELECT min(log_id) AS log_id, timestamp, request_id, server_id, prediction, anomaly_score, risk_level, model_version
FROM prediction_log
GROUP BY timestamp, request_id, server_id, prediction, anomaly_score, risk_level, model_version,
    cpu_usage, memory_usage, request_count, error_rate, avg_latency_ms, p95_latency_ms
