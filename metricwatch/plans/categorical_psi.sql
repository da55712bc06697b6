-- PSI of the prediction value between the halves of the log, over the union of values.
WITH halves AS (
    SELECT
        prediction,
        row_number() OVER (ORDER BY timestamp, log_id) <= floor(count(*) OVER () / 2) AS baseline
    FROM prediction_log
), counts AS (
    SELECT prediction, count(*) FILTER (WHERE baseline) AS rc, count(*) FILTER (WHERE NOT baseline) AS cc
    FROM halves WHERE prediction IS NOT NULL GROUP BY prediction
), totals AS (
    SELECT sum(rc) AS rt, sum(cc) AS ct FROM counts
)
SELECT
    CASE WHEN rt = 0 OR ct = 0 OR rt IS NULL THEN 0.0
         ELSE round(sum(((cc / ct + 1e-6) - (rc / rt + 1e-6)) * ln((cc / ct + 1e-6) / (rc / rt + 1e-6))), 6) END AS psi,
    CAST(count(*) AS INTEGER) AS categories
FROM counts, totals
GROUP BY rt, ct
