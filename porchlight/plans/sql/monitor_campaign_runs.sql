WITH tries AS (
    SELECT *, try_number = max(try_number) OVER (PARTITION BY campaign_id, run_id, task) AS is_last
    FROM task_runs
),
runs AS (
    SELECT campaign_id, run_id, min(scheduled_at) AS scheduled_at,
        CASE WHEN count(*) FILTER (is_last AND state IN ('failed', 'upstream_failed')) > 0 THEN 'FAILED'
             WHEN count(*) FILTER (is_last AND state IS DISTINCT FROM 'success') = 0 THEN 'SUCCESS'
             ELSE 'UNFINISHED' END AS run_state,
        if(run_state = 'UNFINISHED', NULL, epoch_us(max(finished_at)) - epoch_us(min(started_at)))
            / 1e6 AS duration_seconds,
        (duration_seconds > 1800) IS TRUE AS slow, count(*) FILTER (try_number > 1) AS retries
    FROM tries GROUP BY campaign_id, run_id
)
SELECT runs.*, coalesce(sum(total_sent), 0)::BIGINT AS total_sent,
       coalesce(sum(total_failed), 0)::BIGINT AS total_failed
FROM runs LEFT JOIN {{run_totals}} USING (campaign_id, run_id)
GROUP BY ALL
