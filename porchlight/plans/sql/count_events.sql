SELECT renter_id, count(*) FILTER (event_type = 'search') AS search_count
FROM renter_activity
WHERE renter_id IS NOT NULL AND event_timestamp >= '2026-01-29 05:00:00'
GROUP BY ALL
