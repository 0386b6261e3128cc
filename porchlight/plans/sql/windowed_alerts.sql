SELECT dag_id,
       CASE WHEN metric = 'dagrun.duration' AND avg(value) > 1800 THEN 'slow_run'
            WHEN metric = 'audience.ratio_to_avg' AND avg(value) > 2 THEN 'ratio_high'
            WHEN metric = 'audience.ratio_to_avg' AND avg(value) < 0.5 THEN 'ratio_low'
            WHEN metric = 'audience.z_score' AND abs(avg(value)) > 3 THEN 'z_score' END AS rule,
       window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS points, avg(value) AS mean_value
FROM (SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start
      FROM {{tagged_points}} WHERE isfinite(value))
GROUP BY dag_id, metric, window_start HAVING rule IS NOT NULL
