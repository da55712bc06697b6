-- Logged predictions per risk level, exactly as written.
SELECT risk_level, count(*) AS rows
FROM prediction_log
GROUP BY risk_level
ORDER BY risk_level
