SELECT renter_id, count(*) AS search_count,
       list(event_timestamp ORDER BY event_timestamp)[3] AS qualified_at,
       max(event_timestamp) AS last_search_at
FROM {{recent_searches}} SEMI JOIN {{build_audience}} USING (renter_id)
GROUP BY ALL
