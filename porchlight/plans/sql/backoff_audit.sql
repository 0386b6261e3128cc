WITH calls AS (SELECT DISTINCT * FROM provider_calls),
pairs AS (
    SELECT c.batch_id, c.call_no, p.call_no AS previous_no, p.status_code AS previous_status,
           floor((epoch_us(c.called_at) - epoch_us(p.called_at)) / 1000)::BIGINT - p.latency_ms
               AS waited_ms
    FROM calls c LEFT JOIN calls p ON p.batch_id = c.batch_id AND p.call_no = c.call_no - 1
)
SELECT batch_id, call_no,
       CASE WHEN call_no > 5 THEN 'OVER_BUDGET'
            WHEN previous_status <> 429 THEN 'AFTER_FINAL'
            WHEN previous_status = 429 AND waited_ms < 1000 * 2 ** (previous_no - 1) THEN 'TOO_EARLY'
            WHEN previous_status IS NULL AND waited_ms < 1000 * 2 ** previous_no THEN 'TOO_EARLY'
       END AS violation,
       previous_status, waited_ms
FROM pairs WHERE violation IS NOT NULL
