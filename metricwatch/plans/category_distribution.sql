-- Share of each prediction value within each half of the log.
WITH halves AS (
    SELECT
        prediction,
        CASE WHEN row_number() OVER (ORDER BY timestamp, log_id) <= floor(count(*) OVER () / 2) THEN 'baseline' ELSE 'current' END AS half
    FROM prediction_log
)
SELECT half, prediction, round(count(*) / sum(count(*)) OVER (PARTITION BY half), 6) AS share
FROM halves
WHERE prediction IS NOT NULL
GROUP BY half, prediction
