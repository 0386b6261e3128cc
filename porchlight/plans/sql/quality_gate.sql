WITH calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM audience_stage
),
sizes AS (
    SELECT run_date, count(renter_id) AS total_today
    FROM calendar LEFT JOIN audience_stage USING (run_date) GROUP BY ALL
)
SELECT run_date, total_today, avg, ratio, z_score, status, status = 'OK' AS passed
FROM {{size_verdicts}}
