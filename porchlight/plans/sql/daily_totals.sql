SELECT run_date, count(*) AS daily_total FROM audience_stage GROUP BY ALL
