-- PSI of each base metric: the v1 training reference against all logged requests, on reference-decile bins.
-- The decile grid lists 0, 0.1, ..., 1 as consecutive multiples of 0.1 in double precision.
WITH ref AS (
    SELECT feature, round(value, 9) AS v
    FROM (UNPIVOT (SELECT cpu_usage, memory_usage, request_count, error_rate, avg_latency_ms, p95_latency_ms FROM reference_features WHERE model_version = 'v1') ON cpu_usage, memory_usage, request_count, error_rate, avg_latency_ms, p95_latency_ms INTO NAME feature VALUE value)
    WHERE value IS NOT NULL AND NOT isnan(value)
), cur AS (
    SELECT feature, round(value, 9) AS v
    FROM (UNPIVOT (SELECT cpu_usage, memory_usage, request_count, error_rate, avg_latency_ms, p95_latency_ms FROM prediction_log) ON cpu_usage, memory_usage, request_count, error_rate, avg_latency_ms, p95_latency_ms INTO NAME feature VALUE value)
    WHERE value IS NOT NULL AND NOT isnan(value)
), edges AS (
    SELECT feature, list_sort(list_distinct(list_transform(quantile_cont(v, [0.0, 0.1, 0.2, 0.30000000000000004, 0.4, 0.5, 0.6000000000000001, 0.7000000000000001, 0.8, 0.9, 1.0]::DOUBLE[]), lambda x: round(x, 9)))) AS e
    FROM ref
    GROUP BY feature
), ref_bins AS (
    SELECT r.feature, len(list_filter(e[2:len(e) - 1], lambda x: x <= r.v)) AS b, count(*) AS c
    FROM ref r JOIN edges USING (feature)
    WHERE len(e) >= 3
    GROUP BY ALL
), cur_bins AS (
    SELECT c.feature, len(list_filter(e[2:len(e) - 1], lambda x: x <= c.v)) AS b, count(*) AS c
    FROM cur c JOIN edges USING (feature)
    WHERE len(e) >= 3
    GROUP BY ALL
), totals AS (
    SELECT feature, (SELECT sum(c) FROM ref_bins r WHERE r.feature = f.feature) AS rt, (SELECT sum(c) FROM cur_bins k WHERE k.feature = f.feature) AS ct
    FROM (SELECT DISTINCT feature FROM ref_bins) f
), psi AS (
    SELECT
        feature,
        sum(((coalesce(cc, 0) / ct + 1e-6) - (coalesce(rc, 0) / rt + 1e-6)) * ln((coalesce(cc, 0) / ct + 1e-6) / (coalesce(rc, 0) / rt + 1e-6))) AS p
    FROM (
        SELECT coalesce(r.feature, k.feature) AS feature, r.c AS rc, k.c AS cc
        FROM ref_bins r FULL JOIN cur_bins k ON r.feature = k.feature AND r.b = k.b
    ) JOIN totals USING (feature)
    WHERE ct > 0
    GROUP BY feature
)
SELECT
    f.feature,
    round(coalesce(p, 0), 6) AS psi,
    CAST(CASE WHEN len(e) >= 3 THEN len(e) - 1 ELSE 0 END AS INTEGER) AS bins
FROM (SELECT DISTINCT feature FROM ref UNION SELECT DISTINCT feature FROM cur) f
LEFT JOIN edges USING (feature)
LEFT JOIN psi USING (feature)
