-- The metric points that name a campaign, with their three tags as columns.
SELECT metric, ts, value,
       list_filter(tags, lambda t: starts_with(t, 'dag_id='))[1][8:] AS dag_id,
       list_filter(tags, lambda t: starts_with(t, 'run_id='))[1][8:] AS run_id,
       list_filter(tags, lambda t: starts_with(t, 'execution_date='))[1][16:] AS execution_date
FROM metric_points WHERE dag_id IS NOT NULL
