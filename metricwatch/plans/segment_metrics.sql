-- Per-server rates of the prediction log; labels compare trimmed and lower-cased.
SELECT
    coalesce(server_id, 'unknown') AS segment,
    count(*) AS rows,
    round(avg(CASE WHEN lower(trim(prediction)) = 'anomaly' THEN 1.0 ELSE 0.0 END), 6) AS anomaly_rate,
    round(avg(CASE WHEN lower(trim(risk_level)) = 'high' THEN 1.0 ELSE 0.0 END), 6) AS high_risk_rate,
    round(avg(anomaly_score), 6) AS mean_score
FROM prediction_log
GROUP BY 1
