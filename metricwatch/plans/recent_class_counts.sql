-- Prediction values among the 50 newest log rows.
SELECT prediction, count(*) AS rows
FROM (SELECT prediction FROM prediction_log ORDER BY timestamp DESC, log_id DESC LIMIT 50)
GROUP BY prediction
