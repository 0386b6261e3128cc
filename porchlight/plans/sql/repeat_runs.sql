SELECT dag_id, execution_date, count(DISTINCT run_id) AS runs,
       string_agg(DISTINCT run_id, ',' ORDER BY run_id) AS run_ids,
       min(ts) AS first_reported_at, max(ts) AS last_reported_at
FROM {{tagged_points}}
WHERE run_id IS NOT NULL AND execution_date IS NOT NULL
GROUP BY ALL HAVING runs >= 2
