SELECT d.run_date, total_today AS audience_size, status AS gate_status, count(batch_no) AS batches,
    coalesce(sum(calls), 0)::BIGINT AS calls,
    coalesce(sum(recipients) FILTER (outcome = 'SENT'), 0)::BIGINT AS total_sent,
    coalesce(sum(recipients) FILTER (outcome <> 'SENT'), 0)::BIGINT AS total_failed
FROM {{stored_day_verdicts}} d
LEFT JOIN {{recipient_batches}} b ON b.run_date = d.run_date AND status = 'OK'
LEFT JOIN {{slot_outcomes}} ON slot = batch_no % 200
GROUP BY ALL
