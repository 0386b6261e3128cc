-- The size check of each day that has a snapshot.
WITH sizes AS (SELECT run_date, count(*) AS total_today FROM audience_stage GROUP BY ALL)
SELECT * FROM {{size_verdicts}}
