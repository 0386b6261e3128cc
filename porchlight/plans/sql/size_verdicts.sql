-- The size check of each row of `sizes (run_date, total_today)`, which the caller defines.
SELECT *,
    nullif(total_today, 0) / avg AS ratio,
    (nullif(total_today, 0) - avg) / nullif(stddev, 0) AS z_score,
    CASE WHEN total_today = 0 THEN 'EMPTY' WHEN ratio > 2 THEN 'ANOMALY_RATIO'
         WHEN z_score NOT BETWEEN -3 AND 3 THEN 'ANOMALY_ZSCORE' ELSE 'OK' END AS status
FROM (
    SELECT d.run_date, d.total_today, avg(h.total_today) AS avg, stddev_samp(h.total_today) AS stddev
    FROM sizes d LEFT JOIN sizes h ON d.run_date - h.run_date BETWEEN 1 AND 30 AND h.total_today > 0
    GROUP BY ALL
)
