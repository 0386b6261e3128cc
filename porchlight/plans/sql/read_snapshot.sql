SELECT * EXCLUDE (run_date) FROM audience_stage WHERE run_date = '2026-04-28'
