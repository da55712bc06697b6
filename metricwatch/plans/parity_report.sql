-- Gaps and ratios of segment rates over segments with at least two rows.
WITH seg AS (
    SELECT
        coalesce(server_id, 'unknown') AS segment,
        count(*) AS rows,
        round(avg(CASE WHEN lower(trim(prediction)) = 'anomaly' THEN 1.0 ELSE 0.0 END), 6) AS a,
        round(avg(CASE WHEN lower(trim(risk_level)) = 'high' THEN 1.0 ELSE 0.0 END), 6) AS h
    FROM prediction_log
    GROUP BY 1
), q AS (
    SELECT
        count(*) FILTER (WHERE rows >= 2) AS segments,
        count(*) FILTER (WHERE rows < 2) AS small_segments,
        max(a) FILTER (WHERE rows >= 2) AS amax, min(a) FILTER (WHERE rows >= 2) AS amin,
        max(h) FILTER (WHERE rows >= 2) AS hmax, min(h) FILTER (WHERE rows >= 2) AS hmin
    FROM seg
), g AS (
    SELECT
        segments, small_segments,
        coalesce(amax - amin, 0.0) AS anomaly_gap,
        CASE WHEN amax IS NULL OR amax = 0 THEN 1.0 ELSE amin / amax END AS anomaly_ratio,
        coalesce(hmax - hmin, 0.0) AS high_risk_gap,
        CASE WHEN hmax IS NULL OR hmax = 0 THEN 1.0 ELSE hmin / hmax END AS high_risk_ratio
    FROM q
)
SELECT
    (SELECT count(*) FROM prediction_log) AS rows,
    (SELECT round(avg(CASE WHEN lower(trim(prediction)) = 'anomaly' THEN 1.0 ELSE 0.0 END), 6) FROM prediction_log) AS anomaly_rate,
    (SELECT round(avg(CASE WHEN lower(trim(risk_level)) = 'high' THEN 1.0 ELSE 0.0 END), 6) FROM prediction_log) AS high_risk_rate,
    anomaly_gap, anomaly_ratio, high_risk_gap, high_risk_ratio, segments, small_segments,
    anomaly_gap > 0.2 OR high_risk_gap > 0.2 OR anomaly_ratio < 0.8 OR high_risk_ratio < 0.8 AS alert
FROM g
