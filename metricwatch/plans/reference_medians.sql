-- Median of every training feature per model version.
SELECT model_version, feature, median(value) AS median
FROM (
    UNPIVOT reference_features
    ON cpu_usage, memory_usage, request_count, error_rate, avg_latency_ms, p95_latency_ms,
       cpu_usage_roll_mean_3, memory_usage_roll_mean_3, request_count_roll_mean_3, error_rate_roll_mean_3,
       avg_latency_ms_roll_mean_3, p95_latency_ms_roll_mean_3, latency_error_interaction, traffic_error_pressure
    INTO NAME feature VALUE value
)
GROUP BY model_version, feature
