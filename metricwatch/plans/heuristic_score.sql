-- The rule-based score recomputed for every logged request, and whether the log agrees.
WITH scored AS (
    SELECT
        log_id, model_version, prediction AS logged_prediction, anomaly_score AS logged_score, risk_level AS logged_risk,
        round(-least((
            greatest(cpu_usage - 80, 0) / 20
            + greatest(memory_usage - 85, 0) / 15
            + least(error_rate / 0.25, 2)
            + greatest(avg_latency_ms - 700, 0) / 900
            + greatest(p95_latency_ms - 1200, 0) / 1200
        ) / 5, 1), 6) AS anomaly_score
    FROM prediction_log
), labelled AS (
    SELECT *, CASE WHEN anomaly_score <= -0.35 THEN 'anomaly' ELSE 'normal' END AS prediction
    FROM scored
)
SELECT
    log_id,
    anomaly_score,
    prediction,
    CASE WHEN prediction = 'normal' THEN 'low' WHEN anomaly_score <= -0.55 THEN 'high' ELSE 'medium' END AS risk_level,
    coalesce(
        model_version = 'heuristic'
        AND lower(trim(logged_prediction)) = prediction
        AND logged_score = anomaly_score
        AND logged_risk = CASE WHEN prediction = 'normal' THEN 'low' WHEN anomaly_score <= -0.55 THEN 'high' ELSE 'medium' END,
        false
    ) AS matches_log
FROM labelled
