SELECT run_date, count(DISTINCT a.renter_id) AS renters, count(DISTINCT s.renter_id) AS fresh_renters,
       fresh_renters / renters AS coverage, coverage < 0.5 AS low_coverage
FROM audience_stage a LEFT JOIN renter_send_scores s
  ON s.renter_id = a.renter_id AND scored_at::DATE = run_date
 AND scored_at >= run_date + INTERVAL 90 MINUTE
GROUP BY run_date
