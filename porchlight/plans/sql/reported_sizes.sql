-- Each campaign's last reported audience size of each day.
SELECT dag_id, ts::DATE AS day, last(value ORDER BY ts, value) AS audience_size
FROM {{tagged_points}}
WHERE metric = 'audience.size' AND isfinite(value)
GROUP BY ALL
