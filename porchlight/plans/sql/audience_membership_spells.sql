SELECT renter_id, min(run_date) AS first_date, max(run_date) AS last_date,
       count(DISTINCT run_date) AS snapshot_days, max(search_count) AS peak_search_count,
       last_date = (SELECT max(run_date) FROM audience_stage) AS is_current
FROM (
    SELECT *, dense_rank() OVER (ORDER BY run_date)
            - dense_rank() OVER (PARTITION BY renter_id ORDER BY run_date) AS days_missed
    FROM audience_stage
)
GROUP BY renter_id, days_missed
