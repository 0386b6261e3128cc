WITH cases AS (
    SELECT campaign_id, run_date, renter_id, min(finished_at) AS tried_at,
           bool_or(status_code IS NOT DISTINCT FROM 200) AS was_reached
    FROM (SELECT *, unnest(recipients) AS renter_id FROM send_batches)
    WHERE renter_id IS NOT NULL
    GROUP BY ALL HAVING tried_at <= '2026-04-22 05:00:00'
),
days AS (
    SELECT campaign_id, count(*) FILTER (was_reached) AS r, count(*) FILTER (NOT was_reached) AS m,
           count(*) FILTER (converted AND was_reached) AS r_converted,
           count(*) FILTER (converted AND NOT was_reached) AS m_converted
    FROM (
        SELECT *, EXISTS (
            FROM {{signed_leases}} l
            WHERE l.renter_id = c.renter_id AND signed_at > tried_at
              AND signed_at <= tried_at + INTERVAL 168 HOURS
        ) AS converted
        FROM cases c
    )
    GROUP BY campaign_id, run_date HAVING r > 0 AND m > 0
)
SELECT campaign_id, count(*) AS days, sum(r)::BIGINT AS reached, sum(m)::BIGINT AS missed,
       sum(r_converted * m / (r + m)) / sum(r * m / (r + m)) AS reached_rate,
       sum(m_converted * r / (r + m)) / sum(r * m / (r + m)) AS missed_rate,
       reached_rate / nullif(missed_rate, 0) AS lift
FROM days GROUP BY campaign_id
