SELECT campaign_id, arg_min(batch_id, place) AS first_batch_id, min(started_at) AS began_at,
       max(finished_at) AS ended_at, count(*) AS batches, sum(size)::BIGINT AS recipients,
       arg_max_null(next_start, place) AS recovered_at
FROM (
    SELECT *, row_number() OVER in_turn AS place, lead(started_at) OVER in_turn AS next_start,
           row_number() OVER (PARTITION BY campaign_id, down ORDER BY started_at, batch_id) AS alike
    FROM {{logged_batches}}
    WINDOW in_turn AS (PARTITION BY campaign_id ORDER BY started_at, batch_id)
)
WHERE down
GROUP BY campaign_id, place - alike HAVING count(*) >= 5
