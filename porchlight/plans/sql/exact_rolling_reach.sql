-- The true values that the reach sketches estimate.
SELECT d.campaign_id, d.run_date,
       count(DISTINCT renter_id) FILTER (s.run_date = d.run_date) AS reach_1d,
       count(DISTINCT renter_id) FILTER (s.run_date > d.run_date - 7) AS reach_7d,
       count(DISTINCT renter_id) AS reach_30d
FROM (SELECT DISTINCT campaign_id, run_date FROM send_batches WHERE status_code = 200) d
LEFT JOIN {{accepted_sends}} s
  ON s.campaign_id = d.campaign_id AND d.run_date - s.run_date BETWEEN 0 AND 29
GROUP BY ALL
