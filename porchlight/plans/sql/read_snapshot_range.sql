SELECT * FROM audience_stage WHERE run_date BETWEEN '2026-03-29' AND '2026-04-28'
