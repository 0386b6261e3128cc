WITH attempts AS (
    SELECT DISTINCT unnest(recipients) AS renter_id, batch_id, status_code, finished_at
    FROM send_batches WHERE campaign_id = 'winback'
),
since_last_success AS (
    SELECT * FROM attempts
    QUALIFY count(*) FILTER (status_code = 200)
        OVER (PARTITION BY renter_id ORDER BY finished_at DESC, batch_id DESC) = 0
)
SELECT renter_id, batch_id, status_code, finished_at AS failed_at,
       count(*) OVER (PARTITION BY renter_id) AS failures
FROM since_last_success SEMI JOIN {{build_audience}} USING (renter_id)
QUALIFY row_number() OVER (PARTITION BY renter_id ORDER BY finished_at DESC, batch_id DESC) = 1
