SELECT *, scored_at::DATE AS run_date
FROM renter_send_scores WHERE scored_at >= run_date + INTERVAL 90 MINUTE
