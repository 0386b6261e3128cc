SELECT campaign_id, run_date, count(*) AS batches, sum(if(accepted, size, 0))::BIGINT AS total_sent,
       sum(if(accepted, 0, size))::BIGINT AS total_failed, sum(skipped)::BIGINT AS total_skipped,
       count(*) FILTER (status_code = 429) AS rate_limited_batches,
       total_failed / nullif(sum(size), 0) AS error_rate, max(finished_at) AS last_batch_at
FROM {{logged_batches}}
GROUP BY campaign_id, run_date
