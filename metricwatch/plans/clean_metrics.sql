-- Repair-mode cleaning: parse, drop keyless rows and repeats, impute medians (taken before clipping), clip.
WITH parsed AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN TRY_STRPTIME(timestamp, '%Y-%m-%dT%H:%M:%SZ')
            WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_STRPTIME(timestamp, '%Y-%m-%d %H:%M:%S')
        END AS ts
    FROM metric_readings
), kept AS (
    SELECT min(line_id) AS line_id, ts, server_id, cpu_usage, memory_usage, request_count, error_rate, avg_latency_ms, p95_latency_ms, is_anomaly
    FROM parsed
    WHERE ts IS NOT NULL AND server_id IS NOT NULL
    GROUP BY ts, server_id, cpu_usage, memory_usage, request_count, error_rate, avg_latency_ms, p95_latency_ms, is_anomaly
), typed AS (
    SELECT
        line_id,
        ts AS timestamp,
        server_id,
        CASE WHEN regexp_full_match(trim(cpu_usage), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(trim(cpu_usage) AS DOUBLE)) THEN TRY_CAST(trim(cpu_usage) AS DOUBLE) END AS cpu_usage,
        CASE WHEN regexp_full_match(trim(memory_usage), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(trim(memory_usage) AS DOUBLE)) THEN TRY_CAST(trim(memory_usage) AS DOUBLE) END AS memory_usage,
        CASE WHEN regexp_full_match(trim(request_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(trim(request_count) AS DOUBLE)) THEN TRY_CAST(trim(request_count) AS DOUBLE) END AS request_count,
        CASE WHEN regexp_full_match(trim(error_rate), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(trim(error_rate) AS DOUBLE)) THEN TRY_CAST(trim(error_rate) AS DOUBLE) END AS error_rate,
        CASE WHEN regexp_full_match(trim(avg_latency_ms), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(trim(avg_latency_ms) AS DOUBLE)) THEN TRY_CAST(trim(avg_latency_ms) AS DOUBLE) END AS avg_latency_ms,
        CASE WHEN regexp_full_match(trim(p95_latency_ms), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(trim(p95_latency_ms) AS DOUBLE)) THEN TRY_CAST(trim(p95_latency_ms) AS DOUBLE) END AS p95_latency_ms,
        CASE
            WHEN regexp_full_match(trim(is_anomaly), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND abs(TRY_CAST(trim(is_anomaly) AS DOUBLE)) < 2147483648
                THEN CAST(trunc(TRY_CAST(trim(is_anomaly) AS DOUBLE)) AS INTEGER)
            ELSE 0
        END AS is_anomaly
    FROM kept
), medians AS (
    SELECT
        coalesce(median(cpu_usage), 0) AS m_cpu_usage,
        coalesce(median(memory_usage), 0) AS m_memory_usage,
        coalesce(median(request_count), 0) AS m_request_count,
        coalesce(median(error_rate), 0) AS m_error_rate,
        coalesce(median(avg_latency_ms), 0) AS m_avg_latency_ms,
        coalesce(median(p95_latency_ms), 0) AS m_p95_latency_ms
    FROM typed
)
SELECT
    line_id,
    timestamp,
    server_id,
    least(greatest(coalesce(cpu_usage, m_cpu_usage), 0), 100) AS cpu_usage,
    least(greatest(coalesce(memory_usage, m_memory_usage), 0), 100) AS memory_usage,
    greatest(coalesce(request_count, m_request_count), 0) AS request_count,
    least(greatest(coalesce(error_rate, m_error_rate), 0), 1) AS error_rate,
    greatest(coalesce(avg_latency_ms, m_avg_latency_ms), 0) AS avg_latency_ms,
    greatest(coalesce(p95_latency_ms, m_p95_latency_ms), 0) AS p95_latency_ms,
    is_anomaly
FROM typed, medians
