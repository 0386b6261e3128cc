WITH sizes AS {{reported_sizes}}
SELECT *, CASE WHEN history_days < 2 THEN 'NO_BASELINE'
               WHEN audience_size > expected + 2 * deviation + 0.000001 THEN 'ABOVE'
               WHEN audience_size < expected - 2 * deviation - 0.000001 THEN 'BELOW'
               ELSE 'INSIDE' END AS verdict
FROM (
    SELECT d.*, count(h.day) AS history_days, avg(h.audience_size) AS expected,
           stddev_samp(h.audience_size) AS deviation
    FROM sizes d LEFT JOIN sizes h ON h.dag_id = d.dag_id AND d.day - h.day BETWEEN 1 AND 30
    GROUP BY ALL
)
