SELECT dag_id, execution_date, metric, count(*) AS reports, sum(value) AS counter_value,
       last(value ORDER BY ts, value) AS gauge_value, max(ts) AS last_reported_at
FROM {{tagged_points}}
WHERE isfinite(value) AND execution_date IS NOT NULL
GROUP BY ALL
