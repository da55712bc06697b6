-- Anomaly share of each row and the up to 99 rows before it, in log_id order.
SELECT
    log_id,
    avg(CASE WHEN lower(trim(prediction)) = 'anomaly' THEN 1.0 ELSE 0.0 END)
        OVER (ORDER BY log_id ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS anomaly_rate
FROM prediction_log
