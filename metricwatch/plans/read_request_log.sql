-- API log lines that are JSON objects with a parseable time, as typed events (UTC).
WITH parsed AS (
    SELECT line, TRY_CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMPTZ) AS ts
    FROM request_log
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT
    timezone('UTC', ts) AS event_time,
    json_extract_string(line, '$.level') AS level,
    json_extract_string(line, '$.logger') AS logger,
    json_extract_string(line, '$.message') AS message,
    json_extract_string(line, '$.request_id') AS request_id,
    json_extract_string(line, '$.method') AS method,
    json_extract_string(line, '$.path') AS path,
    TRY_CAST(json_extract(line, '$.status_code') AS INTEGER) AS status_code,
    TRY_CAST(json_extract(line, '$.duration_ms') AS DOUBLE) AS duration_ms,
    json_extract_string(line, '$.host') AS host,
    json_extract_string(line, '$.backend') AS backend
FROM parsed
WHERE ts IS NOT NULL
