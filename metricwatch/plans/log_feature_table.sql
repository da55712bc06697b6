-- The 14 model features rebuilt from the prediction log, rows as logged.
SELECT
    log_id, timestamp, server_id, cpu_usage, memory_usage, request_count, error_rate, avg_latency_ms, p95_latency_ms,
    avg(cpu_usage) OVER (PARTITION BY server_id ORDER BY timestamp, log_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS cpu_usage_roll_mean_3,
    avg(memory_usage) OVER (PARTITION BY server_id ORDER BY timestamp, log_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS memory_usage_roll_mean_3,
    avg(request_count) OVER (PARTITION BY server_id ORDER BY timestamp, log_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS request_count_roll_mean_3,
    avg(error_rate) OVER (PARTITION BY server_id ORDER BY timestamp, log_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS error_rate_roll_mean_3,
    avg(avg_latency_ms) OVER (PARTITION BY server_id ORDER BY timestamp, log_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_latency_ms_roll_mean_3,
    avg(p95_latency_ms) OVER (PARTITION BY server_id ORDER BY timestamp, log_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS p95_latency_ms_roll_mean_3,
    avg_latency_ms * (1 + error_rate) AS latency_error_interaction,
    request_count * (1 + 10 * error_rate) AS traffic_error_pressure
FROM prediction_log
