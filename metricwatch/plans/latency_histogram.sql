-- Cumulative latency histogram of scoring requests (failed ones included) per 5-minute window.
WITH parsed AS (
    SELECT
        timezone('UTC', TRY_CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMPTZ)) AS t,
        json_extract_string(line, '$.method') AS method,
        json_extract_string(line, '$.path') AS path,
        json_extract_string(line, '$.message') AS message,
        TRY_CAST(json_extract(line, '$.status_code') AS INTEGER) AS status,
        TRY_CAST(json_extract(line, '$.duration_ms') AS DOUBLE) / 1000 AS seconds
    FROM (SELECT DISTINCT line FROM request_log)
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), requests AS (
    SELECT make_timestamp(CAST(floor(epoch_us(t) / 300000000) * 300000000 AS BIGINT)) AS window_start, seconds
    FROM parsed
    WHERE t IS NOT NULL AND method = 'POST' AND path = '/detect'
        AND message IN ('request_completed', 'request_failed') AND (status IS NULL OR status NOT IN (401, 422))
), bounds AS (
    SELECT unnest([0.01::DOUBLE, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 'inf'::DOUBLE]) AS le
)
SELECT
    window_start,
    le,
    count(*) FILTER (WHERE seconds <= le) AS cumulative_count,
    sum(seconds) AS sum_seconds,
    count(*) AS count
FROM requests, bounds
GROUP BY window_start, le
