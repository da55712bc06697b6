-- Scoring requests per 1-minute window sliding by 15 s and per 15-minute window sliding by 1 minute
-- (the increase); rate is requests per second of the window.
WITH parsed AS (
    SELECT
        timezone('UTC', TRY_CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMPTZ)) AS t,
        json_extract_string(line, '$.method') AS method,
        json_extract_string(line, '$.path') AS path,
        json_extract_string(line, '$.message') AS message,
        TRY_CAST(json_extract(line, '$.status_code') AS INTEGER) AS status
    FROM (SELECT DISTINCT line FROM request_log)
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), requests AS (
    SELECT epoch_us(t) AS us
    FROM parsed
    WHERE t IS NOT NULL AND method = 'POST' AND path = '/detect'
        AND message IN ('request_completed', 'request_failed') AND (status IS NULL OR status NOT IN (401, 422))
), windows AS (
    SELECT 60 AS length_seconds, CAST(floor(us / 15000000) * 15000000 AS BIGINT) - k * 15000000 AS start_us
    FROM requests, range(4) AS r(k)
    UNION ALL
    SELECT 900, CAST(floor(us / 60000000) * 60000000 AS BIGINT) - k * 60000000
    FROM requests, range(15) AS r(k)
)
SELECT
    CAST(length_seconds AS INTEGER) AS length_seconds,
    make_timestamp(start_us) AS window_start,
    count(*) AS requests,
    count(*) / length_seconds AS rate
FROM windows
GROUP BY length_seconds, start_us
