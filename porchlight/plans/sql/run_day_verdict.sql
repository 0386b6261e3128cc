-- The size check of the freshly selected audience, with the stored snapshots as its history.
WITH sizes AS (
    SELECT run_date, count(*) AS total_today FROM audience_stage
    WHERE run_date < '2026-04-29' GROUP BY ALL
    UNION ALL SELECT DATE '2026-04-29', count(*) FROM {{build_audience}}
)
SELECT * FROM {{size_verdicts}} WHERE run_date = '2026-04-29'
