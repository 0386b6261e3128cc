WITH RECURSIVE batches AS MATERIALIZED (
    SELECT * EXCLUDE (recipients, body),
           row_number() OVER (PARTITION BY campaign_id, run_id ORDER BY started_at, batch_id) AS place
    FROM {{logged_batches}}
),
-- The state in which each batch finds its run's breaker.
states (campaign_id, run_id, place, failures, failed_at) AS (
    SELECT campaign_id, run_id, place, 0, started_at FROM batches WHERE place = 1
    UNION ALL
    SELECT campaign_id, run_id, place + 1,
           CASE WHEN blocked THEN failures WHEN down THEN failures + 1 ELSE 0 END,
           if(blocked, failed_at, finished_at)
    FROM (SELECT *, failures >= 5 AND started_at <= failed_at + INTERVAL 60 SECOND AS blocked
          FROM states JOIN batches USING (campaign_id, run_id, place))
)
SELECT campaign_id, run_id, count(*) AS batches,
       count(*) FILTER (failures = 4 AND down) AS times_opened,
       count(*) FILTER (failures >= 5 AND NOT blocked) AS probes,
       count(*) FILTER (blocked) AS blocked_batches,
       sum(if(blocked, size, 0))::BIGINT AS blocked_recipients,
       sum(if(blocked AND accepted, size, 0))::BIGINT AS lost_sends
FROM (SELECT *, failures >= 5 AND started_at <= failed_at + INTERVAL 60 SECOND AS blocked
      FROM states JOIN batches USING (campaign_id, run_id, place))
GROUP BY ALL
