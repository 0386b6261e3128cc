WITH RECURSIVE batches AS MATERIALIZED (
    SELECT *, coalesce(status_code >= 500, true) AS down FROM {{deliver_with_retry}}
),
-- The state in which each batch finds its lane's breaker.
states (batch_no, failures, failed_at) AS (
    SELECT batch_no, 0, 0::BIGINT FROM batches WHERE batch_no % 50 = 0
    UNION ALL
    SELECT batch_no + 1, CASE WHEN blocked THEN failures WHEN down THEN failures + 1 ELSE 0 END,
           if(blocked, failed_at, 15 * batch_no)
    FROM (SELECT *, failures >= 5 AND 15 * batch_no - failed_at <= 60 AS blocked
          FROM states JOIN batches USING (batch_no))
    WHERE batch_no % 50 < 49
)
SELECT batch_no, batch_no // 50 AS lane, recipients, if(blocked, 0, calls) AS calls,
       if(blocked, NULL, status_code) AS status_code, if(blocked, 'CIRCUIT_OPEN', outcome) AS outcome
FROM (SELECT *, failures >= 5 AND 15 * batch_no - failed_at <= 60 AS blocked
      FROM states JOIN batches USING (batch_no))
