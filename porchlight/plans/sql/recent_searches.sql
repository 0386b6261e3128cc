-- The searches from 90 days before the run on.
SELECT renter_id, event_timestamp
FROM renter_activity
WHERE event_type = 'search' AND event_timestamp >= TIMESTAMPTZ '2026-01-29 05:00:00'
