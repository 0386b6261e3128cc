SELECT batch_id, generate_subscripts(recipients, 1)::INT AS position, unnest(recipients) AS renter_id,
       campaign_id, run_id, run_date, outcome, status_code,
       if(outcome = 'FAILED', body, NULL) AS error_body, calls, finished_at AS attempted_at
FROM (
    SELECT *, {{outcome_of_status}} AS outcome,
           (SELECT count(DISTINCT call_no) FROM provider_calls WHERE batch_id = b.batch_id) AS calls
    FROM {{logged_batches}} b
)
