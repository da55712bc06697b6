-- First floor(n/2) rows in (timestamp, log_id) order are the baseline, the rest current.
SELECT
    log_id,
    CASE WHEN row_number() OVER (ORDER BY timestamp, log_id) <= floor(count(*) OVER () / 2) THEN 'baseline' ELSE 'current' END AS half
FROM prediction_log
