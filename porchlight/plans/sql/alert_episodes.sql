SELECT dag_id, rule, min(window_end) AS fired_at, max(window_end) + INTERVAL 1 MINUTE AS cleared_at,
       count(*) AS minutes, if(rule = 'ratio_low', min(mean_value), max(abs(mean_value))) AS worst_mean
FROM (
    SELECT *, window_end - to_minutes(row_number() OVER (PARTITION BY dag_id, rule ORDER BY window_end))
              AS episode
    FROM {{windowed_alerts}}
)
GROUP BY dag_id, rule, episode
