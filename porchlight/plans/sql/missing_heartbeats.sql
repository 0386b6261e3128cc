WITH points AS (SELECT * FROM {{tagged_points}} WHERE ts <= '2026-04-29 05:00:00'),
beats AS (SELECT DISTINCT dag_id, ts FROM points WHERE metric = 'dagrun.completed')
SELECT dag_id, ts AS gap_start, coalesce(next_ts, TIMESTAMPTZ '2026-04-29 05:00:00') AS gap_end,
       (epoch_us(gap_end) - epoch_us(ts)) / 1e6 AS gap_seconds, next_ts IS NULL AS still_open
FROM (SELECT DISTINCT dag_id FROM points)
LEFT JOIN (SELECT *, lead(ts) OVER (PARTITION BY dag_id ORDER BY ts) AS next_ts FROM beats)
  USING (dag_id)
WHERE ts IS NULL OR gap_seconds > 3600
