WITH batches AS (
    SELECT batch_no, count(DISTINCT renter_id) AS size
    FROM (SELECT renter_id, (dense_rank() OVER (ORDER BY renter_id) - 1) // 100 AS batch_no
          FROM {{build_audience}})
    GROUP BY ALL
)
SELECT 'winback' AS campaign_id, run_date, total_today AS audience_size, status AS gate_status,
    count(batch_no) AS batches,
    coalesce(sum(size) FILTER (outcome = 'SENT'), 0)::BIGINT AS total_sent,
    coalesce(sum(size) FILTER (outcome <> 'SENT'), 0)::BIGINT AS total_failed,
    coalesce(sum(skipped), 0)::BIGINT AS total_skipped
FROM {{run_day_verdict}}
LEFT JOIN batches ON status = 'OK'
LEFT JOIN {{slot_outcomes}} ON slot = batch_no % 200
GROUP BY ALL
