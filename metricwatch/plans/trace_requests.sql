-- Each distinct request event with its logged predictions by request id (null or empty ids never match).
WITH events AS (
    SELECT
        json_extract_string(line, '$.request_id') AS request_id,
        timezone('UTC', TRY_CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMPTZ)) AS event_time,
        json_extract_string(line, '$.message') AS message,
        json_extract_string(line, '$.path') AS path,
        TRY_CAST(json_extract(line, '$.status_code') AS INTEGER) AS status_code,
        TRY_CAST(json_extract(line, '$.duration_ms') AS DOUBLE) AS duration_ms
    FROM (SELECT DISTINCT line FROM request_log)
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT e.request_id, e.event_time, e.path, e.status_code, e.duration_ms, p.log_id, p.prediction, p.anomaly_score
FROM events e
LEFT JOIN prediction_log p ON e.request_id = p.request_id AND e.request_id <> ''
WHERE e.event_time IS NOT NULL AND e.message IN ('request_completed', 'request_failed')
