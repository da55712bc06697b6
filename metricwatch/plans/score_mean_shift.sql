-- Mean anomaly score of each half of the log and their absolute difference.
WITH halves AS (
    SELECT
        anomaly_score,
        row_number() OVER (ORDER BY timestamp, log_id) <= floor(count(*) OVER () / 2) AS baseline
    FROM prediction_log
), m AS (
    SELECT avg(anomaly_score) FILTER (WHERE baseline) AS b, avg(anomaly_score) FILTER (WHERE NOT baseline) AS c FROM halves
)
SELECT
    CASE WHEN b IS NOT NULL AND c IS NOT NULL THEN round(b, 6) END AS baseline_mean,
    CASE WHEN b IS NOT NULL AND c IS NOT NULL THEN round(c, 6) END AS current_mean,
    CASE WHEN b IS NOT NULL AND c IS NOT NULL THEN round(abs(c - b), 6) END AS shift
FROM m
