SELECT renter_id, if(reached, 'ALREADY_SENT', 'SENT') AS action,
       if(reached, NULL, (row_number() OVER (PARTITION BY reached ORDER BY renter_id) - 1) // 100)
           AS batch_no
FROM (
    SELECT DISTINCT renter_id, EXISTS (
        FROM {{accepted_sends}} s
        WHERE campaign_id = 'winback' AND s.run_date = a.run_date AND s.renter_id = a.renter_id
    ) AS reached
    FROM audience_stage a WHERE run_date = '2026-04-28'
)
