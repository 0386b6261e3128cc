SELECT campaign_id, run_date, renter_id, count(*) AS times_sent, count(DISTINCT batch_id) AS batches,
       count(DISTINCT run_id) AS runs, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM {{accepted_sends}}
GROUP BY ALL HAVING times_sent >= 2
