SELECT renter_id, batch_no, calls, status_code, outcome
FROM (
    SELECT DISTINCT renter_id, (dense_rank() OVER (ORDER BY renter_id) - 1) // 100 AS batch_no
    FROM audience_stage WHERE run_date = '2026-04-28'
)
JOIN {{slot_outcomes}} ON slot = batch_no % 200
