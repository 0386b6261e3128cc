-- The stored events, and those of the export lines that load.
SELECT renter_id, event_type, event_timestamp, false AS loaded FROM renter_activity
UNION ALL
SELECT fields[1], fields[2], times[3], true FROM {{export_records}}
WHERE feed = 'activity' AND len(fields) = 6 AND (fields[3] IS NULL OR times[3] IS NOT NULL)
