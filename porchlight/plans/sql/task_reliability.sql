SELECT * EXCLUDE (durations), durations[(len(durations) + 1) // 2] AS median_seconds,
       durations[(95 * len(durations) + 99) // 100] AS p95_seconds
FROM (
    SELECT day, task, count(*) AS instances, count(*) FILTER (try_number > 1) AS retried,
           count(*) FILTER (try_number > 1 AND state = 'success') AS recovered,
           count(*) FILTER (try_number >= 3 AND state = 'failed') AS exhausted,
           list(took ORDER BY took) FILTER (state = 'success' AND took IS NOT NULL) AS durations
    FROM (
        SELECT *, (min(scheduled_at) OVER instance)::DATE AS day,
               (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS took
        FROM task_runs
        WINDOW instance AS (PARTITION BY campaign_id, run_id, task)
        QUALIFY try_number = max(try_number) OVER instance
    )
    GROUP BY ALL
)
