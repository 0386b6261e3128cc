-- Each batch of the log once.
SELECT *, len(recipients) AS size, status_code IS NOT DISTINCT FROM 200 AS accepted,
       coalesce(status_code >= 500, true) AS down, {{skipped_in_body}} AS skipped
FROM (SELECT DISTINCT * FROM send_batches)
