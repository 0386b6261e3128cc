WITH points AS (SELECT * FROM {{tagged_points}} WHERE ts <= '2026-04-29 05:00:00'),
starts AS (
    SELECT dag_id, min(ts) AS silent_since, false AS ever_completed FROM points GROUP BY dag_id
    UNION SELECT dag_id, ts, true FROM points WHERE metric = 'dagrun.completed'
)
SELECT *, lead(silent_since) OVER (PARTITION BY dag_id ORDER BY silent_since, ever_completed)
              AS silent_until
FROM starts
QUALIFY coalesce(silent_until, '2026-04-29 05:00:00') > silent_since + INTERVAL 1 HOUR
