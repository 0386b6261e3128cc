WITH recent AS (
    SELECT *, event_timestamp AS ts FROM renter_activity
    WHERE renter_id IS NOT NULL AND event_timestamp >= '2026-01-29 05:00:00'
),
entries AS (
    SELECT * FROM recent WHERE event_type = 'search'
    QUALIFY row_number() OVER (PARTITION BY renter_id ORDER BY ts, channel, utm_source) = 1
),
starts AS (
    SELECT *, (SELECT min(ts) FROM recent e WHERE e.renter_id = p.renter_id
               AND e.event_type = 'application_start' AND e.ts >= p.ts) AS started_at
    FROM entries p
),
completions AS (
    SELECT *, (SELECT min(ts) FROM recent e WHERE e.renter_id = p.renter_id
               AND e.event_type = 'application_complete' AND e.ts >= started_at) AS completed_at
    FROM starts p
),
leases AS (
    SELECT *, (SELECT min(ts) FROM recent e WHERE e.renter_id = p.renter_id
               AND e.event_type = 'lease_signed' AND e.ts >= completed_at) AS signed_at
    FROM completions p
)
SELECT channel, utm_source, count(*) AS searched, count(started_at) AS started,
       count(completed_at) AS completed, count(signed_at) AS signed
FROM leases GROUP BY ALL
