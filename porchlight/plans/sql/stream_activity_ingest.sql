SELECT event_timestamp::DATE AS event_date,
       CASE WHEN event_timestamp IS NULL THEN 'NO_TIME' WHEN renter_id IS NULL THEN 'NO_RENTER'
            WHEN {{is_known_event}} THEN 'STORED' ELSE 'BAD_TYPE' END AS verdict,
       count(*) AS events, count(DISTINCT renter_id) AS renters
FROM renter_activity GROUP BY ALL
