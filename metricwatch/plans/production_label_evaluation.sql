-- Each prediction takes the label of its server's latest reading, if that is at most 300 seconds old.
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
    SELECT min(line_id) AS line_id, ts, server_id, is_anomaly
    FROM parsed
    WHERE ts IS NOT NULL AND server_id IS NOT NULL
    GROUP BY ts, server_id, cpu_usage, memory_usage, request_count, error_rate, avg_latency_ms, p95_latency_ms, is_anomaly
), labels AS (
    SELECT server_id, ts, arg_max(coalesce(trunc(TRY_CAST(trim(is_anomaly) AS DOUBLE)), 0), line_id) AS label
    FROM kept
    GROUP BY server_id, ts
), judged AS (
    SELECT
        p.model_version,
        lower(trim(p.prediction)) = 'anomaly' AS flagged,
        CASE WHEN epoch_us(p.timestamp::TIMESTAMP) - epoch_us(l.ts) <= 300000000 THEN l.label = 1 END AS positive
    FROM prediction_log p
    ASOF LEFT JOIN labels l ON p.server_id = l.server_id AND p.timestamp::TIMESTAMP >= l.ts
), counted AS (
    SELECT
        model_version,
        count(*) AS predictions,
        count(positive) AS labelled,
        count(*) FILTER (positive AND flagged) AS tp,
        count(*) FILTER (NOT positive AND flagged) AS fp,
        count(*) FILTER (positive AND NOT flagged) AS fn,
        count(*) FILTER (NOT positive AND NOT flagged) AS tn
    FROM judged
    GROUP BY model_version
)
SELECT
    *,
    round(coalesce(tp / nullif(tp + fp, 0), 0), 6) AS precision,
    round(coalesce(tp / nullif(tp + fn, 0), 0), 6) AS recall,
    round(coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0), 6) AS f1_score,
    round(coalesce(fp / nullif(fp + tn, 0), 0), 6) AS false_positive_rate
FROM counted
