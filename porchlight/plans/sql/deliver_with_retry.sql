SELECT batch_no, count(*)::INT AS recipients, calls, rate_limit_hits, status_code, outcome,
       base_wait_seconds
FROM (SELECT (row_number() OVER () - 1) // 100 AS batch_no
      FROM (SELECT DISTINCT run_date, renter_id FROM audience_stage))
JOIN {{slot_outcomes}} ON slot = batch_no % 200
GROUP BY ALL
