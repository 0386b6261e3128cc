WITH unified AS (
    SELECT renter_id, event_type, event_timestamp,
           if(channel IN ('ios', 'android'), 'stream', 'conversion') AS writer
    FROM renter_activity
    WHERE writer = 'conversion'
       OR renter_id IS NOT NULL AND event_timestamp IS NOT NULL AND {{is_known_event}}
    UNION ALL
    SELECT renter_id, event_type, event_timestamp, 'load' FROM {{activity_with_exports}} WHERE loaded
),
audience AS (WITH renter_activity AS (FROM unified) FROM {{build_audience}})
SELECT renter_id,
       count(*) FILTER (writer = 'conversion') AS converted_rows,
       count(*) FILTER (writer = 'stream') AS streamed_rows,
       count(*) FILTER (writer = 'load') AS loaded_rows,
       count(renter_id) FILTER (event_type = 'search' AND event_timestamp >= '2026-01-29 05:00:00')
           AS search_count,
       coalesce(renter_id IN (SELECT renter_id FROM audience), false) AS in_audience
FROM unified GROUP BY renter_id
