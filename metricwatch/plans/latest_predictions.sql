-- The 100 newest log rows, oldest first.
SELECT
    CAST(row_number() OVER (ORDER BY timestamp, log_id) AS INTEGER) AS position,
    log_id, timestamp, request_id, server_id, prediction, anomaly_score, risk_level, model_version
FROM (SELECT * FROM prediction_log ORDER BY timestamp DESC, log_id DESC LIMIT 100)
