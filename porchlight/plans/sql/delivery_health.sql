SELECT campaign_id, run_id, sum(total_sent + total_failed)::BIGINT AS attempted,
       sum(total_failed)::BIGINT AS failed, failed / nullif(attempted, 0) AS error_rate,
       sum(calls)::BIGINT AS calls, sum(rate_limit_hits)::BIGINT AS rate_limit_hits,
       sum(unanswered_calls)::BIGINT AS unanswered_calls
FROM {{run_totals}}
GROUP BY campaign_id, run_id
