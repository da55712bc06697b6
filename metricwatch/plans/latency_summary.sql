-- Requests, failures, throughput and latency percentiles per path and overall.
WITH events AS (
    SELECT
        timezone('UTC', TRY_CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMPTZ)) AS t,
        json_extract_string(line, '$.message') AS message,
        json_extract_string(line, '$.path') AS path,
        TRY_CAST(json_extract(line, '$.status_code') AS INTEGER) AS status_code,
        TRY_CAST(json_extract(line, '$.duration_ms') AS DOUBLE) AS duration_ms
    FROM (SELECT DISTINCT line FROM request_log)
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), requests AS (
    SELECT * FROM events WHERE t IS NOT NULL AND message IN ('request_completed', 'request_failed')
)
SELECT
    path,
    count(*) AS requests,
    count(*) FILTER (WHERE status_code >= 500 OR message = 'request_failed') AS failures,
    coalesce(count(*) FILTER (WHERE status_code >= 500 OR message = 'request_failed') / count(*), 0.0) AS failure_rate,
    count(*) / nullif(epoch(max(t)) - epoch(min(t)), 0) AS requests_per_s,
    quantile_cont(duration_ms, 0.5) AS p50_ms,
    quantile_cont(duration_ms, 0.95) AS p95_ms,
    quantile_cont(duration_ms, 0.99) AS p99_ms,
    max(duration_ms) AS max_ms
FROM requests
GROUP BY ROLLUP (path)
