-- The batches and calls of each run and day, totalled.
SELECT campaign_id, run_id, run_date, count(*) AS batches,
    sum(if(accepted, size, 0))::BIGINT AS total_sent, sum(if(accepted, 0, size))::BIGINT AS total_failed,
    sum(skipped)::BIGINT AS total_skipped,
    (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1e6 AS elapsed_seconds,
    coalesce(sum(made), 0) AS calls, coalesce(sum(limited), 0) AS rate_limit_hits,
    coalesce(sum(unanswered), 0) AS unanswered_calls
FROM {{logged_batches}}
LEFT JOIN (
    SELECT batch_id, count(*) AS made, count(*) FILTER (status_code = 429) AS limited,
           count(*) - count(status_code) AS unanswered
    FROM (SELECT DISTINCT * FROM provider_calls) GROUP BY ALL
) USING (batch_id)
GROUP BY ALL
