SELECT renter_id,
    count(*) FILTER (is_search AND ts < '2026-04-28 05:00:00') AS previous_count,
    count(*) FILTER (is_search AND ts >= '2026-04-28 05:00:00') AS added,
    count(*) FILTER (is_search AND ts < '2026-01-29 05:00:00') AS expired,
    count(*) FILTER (is_search AND ts >= '2026-01-29 05:00:00') AS search_count
FROM (SELECT renter_id, event_type = 'search' AS is_search, event_timestamp AS ts FROM renter_activity)
WHERE renter_id IS NOT NULL AND ts >= '2026-01-28 05:00:00'
GROUP BY ALL
