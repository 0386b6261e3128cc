SELECT renter_id, suppression_reason, suppressed_at,
       if(count(DISTINCT source) OVER (PARTITION BY renter_id) = 2, 'BOTH', source) AS origin
FROM (
    SELECT *, 'STORED' AS source FROM suppression_list
    UNION ALL
    SELECT fields[1], fields[2], times[3], 'NEW' FROM {{export_records}}
    WHERE feed = 'suppressions' AND len(fields) = 3 AND (fields[3] IS NULL OR times[3] IS NOT NULL)
)
WHERE renter_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY renter_id ORDER BY suppressed_at, suppression_reason) = 1
