SELECT date_trunc('hour', called_at) AS hour_start, count(*) AS calls,
       count(*) FILTER (status_code = 429) AS rate_limit_hits,
       count(*) - count(status_code) AS unanswered_calls
FROM (SELECT DISTINCT * FROM provider_calls)
GROUP BY ALL
