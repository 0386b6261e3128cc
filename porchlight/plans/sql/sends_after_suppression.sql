SELECT campaign_id, renter_id, suppressed_at, suppression_reason, count(*) AS violations,
       min(sent_at) AS first_violation_at, max(sent_at) AS last_violation_at
FROM {{accepted_sends}}
JOIN (
    SELECT * FROM suppression_list
    QUALIFY row_number() OVER (PARTITION BY renter_id ORDER BY suppressed_at, suppression_reason) = 1
) USING (renter_id)
WHERE sent_at >= suppressed_at
GROUP BY ALL
