SELECT total_today, avg, stddev, ratio, z_score, status
FROM {{stored_day_verdicts}}
WHERE run_date = '2026-04-28'
