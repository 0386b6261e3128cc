SELECT campaign_id, run_id, deadline, string_agg(task, ',' ORDER BY task) AS late_tasks,
       count(*) AS late_count, count(*) - count(done_at) AS unfinished_count
FROM (
    SELECT campaign_id, run_id, task,
        min(min(scheduled_at)) OVER (PARTITION BY campaign_id, run_id) + INTERVAL 3 HOUR AS deadline,
        min(finished_at) FILTER (state = 'success' AND finished_at <= '2026-04-29 05:00:00') AS done_at
    FROM task_runs GROUP BY campaign_id, run_id, task
)
WHERE done_at > deadline OR (done_at IS NULL AND deadline < '2026-04-29 05:00:00')
GROUP BY ALL
