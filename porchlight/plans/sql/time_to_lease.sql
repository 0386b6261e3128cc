WITH entrants AS (
    SELECT campaign_id, renter_id, min(finished_at) AS entered
    FROM (SELECT *, unnest(recipients) AS renter_id FROM send_batches)
    WHERE status_code = 200 AND finished_at <= '2026-04-29 05:00:00' AND renter_id IS NOT NULL
    GROUP BY ALL
),
endings AS (
    SELECT campaign_id, lease,
           (epoch_us(coalesce(lease, TIMESTAMPTZ '2026-04-29 05:00:00')) - epoch_us(entered))
               // 86400000000 AS day_no
    FROM (
        SELECT *, (
            SELECT min(signed_at) FROM {{signed_leases}} l
            WHERE l.renter_id = e.renter_id AND signed_at > entered
              AND signed_at <= '2026-04-29 05:00:00'
        ) AS lease
        FROM entrants e
    )
),
days AS (
    SELECT campaign_id, day_no,
           (sum(count(*)) OVER (PARTITION BY campaign_id ORDER BY day_no DESC))::BIGINT AS followed,
           count(lease) AS signed, count(*) - count(lease) AS still_waiting
    FROM endings GROUP BY campaign_id, day_no
)
SELECT *,
       1 - product(1 - signed / followed) OVER (PARTITION BY campaign_id ORDER BY day_no) AS signed_share
FROM days
