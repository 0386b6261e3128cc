SELECT event_timestamp::DATE AS event_date, count(*) FILTER (NOT loaded) AS rows_before,
       count(*) FILTER (loaded) AS rows_loaded, count(*) AS rows_after,
       count(*) FILTER (event_type = 'search') AS searches_after,
       count(DISTINCT renter_id) AS renters_after
FROM {{activity_with_exports}}
GROUP BY ALL
