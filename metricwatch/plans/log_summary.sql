-- Prediction-log totals per model version, plus one all-versions row (model_version null).
SELECT
    model_version,
    count(*) AS total_predictions,
    count(*) FILTER (WHERE lower(trim(prediction)) = 'normal') AS normal_predictions,
    count(*) FILTER (WHERE lower(trim(prediction)) = 'anomaly') AS anomaly_predictions,
    round(avg(anomaly_score), 6) AS mean_score
FROM prediction_log
GROUP BY ROLLUP (model_version)
