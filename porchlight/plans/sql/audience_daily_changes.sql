WITH days AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_date,
           count(DISTINCT renter_id) AS members, count(*) - members AS extra_rows
    FROM audience_stage GROUP BY run_date
),
pairs AS (SELECT DISTINCT run_date, renter_id FROM audience_stage),
debuts AS (SELECT min(run_date) AS run_date FROM pairs GROUP BY renter_id)
SELECT * EXCLUDE (had), members - stayed - first_time AS came_back, had - stayed AS departed
FROM (
    SELECT *,
        (SELECT count(*) FROM pairs a JOIN pairs b USING (renter_id)
         WHERE a.run_date = d.run_date AND b.run_date = d.previous_date) AS stayed,
        (SELECT count(*) FROM debuts WHERE run_date = d.run_date) AS first_time,
        (SELECT count(*) FROM pairs WHERE run_date = d.previous_date) AS had
    FROM days d
)
