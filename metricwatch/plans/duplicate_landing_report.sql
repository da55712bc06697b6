-- Groups of raw rows equal in all nine landed columns (nulls equal) with more than one row.
SELECT min(line_id) AS first_line_id, count(*) AS copies, count(DISTINCT source_file) AS files
FROM metric_readings
GROUP BY timestamp, server_id, cpu_usage, memory_usage, request_count, error_rate, avg_latency_ms, p95_latency_ms, is_anomaly
HAVING count(*) > 1
