SELECT DISTINCT run_date, renter_id,
       (dense_rank() OVER (PARTITION BY run_date ORDER BY renter_id) - 1) // 100 AS batch_no
FROM audience_stage
