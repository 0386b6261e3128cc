SELECT dag_id, count(*) AS history_days, avg(y) AS mean_size,
       avg(y) - avg(x) * coalesce(covar_pop(x, y) / nullif(var_pop(x), 0), 0) AS forecast_size
FROM (SELECT dag_id, day - DATE '2026-04-29' AS x, audience_size AS y FROM {{reported_sizes}})
WHERE x BETWEEN -30 AND -1
GROUP BY ALL
