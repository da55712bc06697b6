-- Per landing file: rows with a parseable time, rows landed after their reading day, worst delay.
WITH parsed AS (
    SELECT
        source_file,
        ingested_at,
        CASE
            WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN TRY_STRPTIME(timestamp, '%Y-%m-%dT%H:%M:%SZ')
            WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_STRPTIME(timestamp, '%Y-%m-%d %H:%M:%S')
        END AS ts
    FROM metric_readings
)
SELECT
    source_file,
    count(ts) AS rows,
    count(*) FILTER (WHERE CAST(ts AS DATE) < CAST(timezone('UTC', ingested_at) AS DATE)) AS late_rows,
    CAST(max(floor(epoch(ingested_at)) - epoch(ts)) AS BIGINT) AS max_delay_seconds,
    count(*) FILTER (WHERE ts IS NULL) AS unparsed_rows
FROM parsed
GROUP BY source_file
