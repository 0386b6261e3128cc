-- One row per message that the provider accepted.
SELECT * FROM (
    SELECT batch_id, campaign_id, run_id, run_date, finished_at AS sent_at,
           unnest(recipients) AS renter_id
    FROM (SELECT DISTINCT * FROM send_batches WHERE status_code = 200)
)
WHERE renter_id IS NOT NULL
