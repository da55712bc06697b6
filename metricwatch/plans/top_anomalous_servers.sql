-- The ten servers with at least 100 logged rows and the highest anomaly rates.
WITH seg AS (
    SELECT
        coalesce(server_id, 'unknown') AS segment,
        count(*) AS rows,
        avg(CASE WHEN lower(trim(prediction)) = 'anomaly' THEN 1.0 ELSE 0.0 END) AS rate
    FROM prediction_log
    GROUP BY 1
    HAVING count(*) >= 100
)
SELECT CAST(row_number() OVER (ORDER BY rate DESC, rows DESC, segment) AS INTEGER) AS rank, segment, rows, round(rate, 6) AS anomaly_rate
FROM seg
ORDER BY rank
LIMIT 10
