-- Running totals of scoring requests, errors and predictions per class in 15-second buckets.
WITH parsed AS (
    SELECT
        timezone('UTC', TRY_CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMPTZ)) AS t,
        json_extract_string(line, '$.method') AS method,
        json_extract_string(line, '$.path') AS path,
        json_extract_string(line, '$.message') AS message,
        TRY_CAST(json_extract(line, '$.status_code') AS INTEGER) AS status
    FROM (SELECT DISTINCT line FROM request_log)
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), events AS (
    SELECT
        epoch_us(t) AS us,
        1 AS r,
        CASE WHEN coalesce(status >= 500, false) OR message = 'request_failed' THEN 1 ELSE 0 END AS e,
        0 AS n,
        0 AS a
    FROM parsed
    WHERE t IS NOT NULL AND method = 'POST' AND path = '/detect'
        AND message IN ('request_completed', 'request_failed') AND (status IS NULL OR status NOT IN (401, 422))
    UNION ALL
    SELECT
        epoch_us(timestamp),
        0,
        0,
        CASE WHEN lower(trim(prediction)) = 'normal' THEN 1 ELSE 0 END,
        CASE WHEN lower(trim(prediction)) = 'anomaly' THEN 1 ELSE 0 END
    FROM prediction_log
), buckets AS (
    SELECT CAST(floor(us / 15000000) * 15000000 AS BIGINT) AS b, sum(r) AS r, sum(e) AS e, sum(n) AS n, sum(a) AS a
    FROM events
    GROUP BY 1
)
SELECT
    make_timestamp(b) AS bucket_start,
    CAST(sum(r) OVER w AS BIGINT) AS requests_total,
    CAST(sum(e) OVER w AS BIGINT) AS errors_total,
    CAST(sum(n) OVER w AS BIGINT) AS normal_total,
    CAST(sum(a) OVER w AS BIGINT) AS anomaly_total
FROM buckets
WINDOW w AS (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
