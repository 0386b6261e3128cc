SELECT DISTINCT renter_id, event_timestamp AS signed_at
FROM renter_activity
WHERE event_type = 'lease_signed' AND renter_id IS NOT NULL AND event_timestamp IS NOT NULL
