-- Per UTC day: detection requests received, their outcomes in the API log, and rows logged.
WITH parsed AS (
    SELECT
        timezone('UTC', TRY_CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMPTZ)) AS t,
        json_extract_string(line, '$.method') AS method,
        json_extract_string(line, '$.path') AS path,
        json_extract_string(line, '$.message') AS message,
        TRY_CAST(json_extract(line, '$.status_code') AS INTEGER) AS status
    FROM (SELECT DISTINCT line FROM request_log)
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), outcomes AS (
    SELECT
        CAST(t AS DATE) AS date,
        0 AS received,
        CASE WHEN status = 401 THEN 1 ELSE 0 END AS unauthorized,
        CASE WHEN status = 422 THEN 1 ELSE 0 END AS rejected,
        CASE WHEN coalesce(status >= 500, false) OR message = 'request_failed' THEN 1 ELSE 0 END AS failed,
        CASE WHEN status = 200 THEN 1 ELSE 0 END AS completed,
        0 AS logged
    FROM parsed
    WHERE t IS NOT NULL AND method = 'POST' AND path = '/detect' AND message IN ('request_completed', 'request_failed')
), events AS (
    SELECT CAST(received_at AS DATE) AS date, 1 AS received, 0 AS unauthorized, 0 AS rejected, 0 AS failed, 0 AS completed, 0 AS logged
    FROM detect_requests
    UNION ALL
    SELECT * FROM outcomes
    UNION ALL
    SELECT CAST(timestamp AS DATE), 0, 0, 0, 0, 0, 1 FROM prediction_log
)
SELECT
    date,
    CAST(sum(received) AS BIGINT) AS received,
    CAST(sum(unauthorized) AS BIGINT) AS unauthorized,
    CAST(sum(rejected) AS BIGINT) AS rejected,
    CAST(sum(failed) AS BIGINT) AS failed,
    CAST(sum(completed) AS BIGINT) AS completed,
    CAST(sum(logged) AS BIGINT) AS logged
FROM events
GROUP BY date
