SELECT run_id, run_date, metric, value,
       'dag_id=winback,run_id=' || run_id || ',execution_date=' || run_date AS tags
FROM (
    SELECT run_id, run_date,
           coalesce(total_today, 0)::DOUBLE AS "audience.size", ratio AS "audience.ratio_to_avg",
           z_score AS "audience.z_score", total_sent::DOUBLE AS "esp.send.success",
           total_failed::DOUBLE AS "esp.send.failed", total_skipped::DOUBLE AS "esp.send.skipped",
           total_failed / nullif(total_sent + total_failed, 0) AS "esp.error_rate",
           rate_limit_hits::DOUBLE AS "esp.rate_limit_hits"
    FROM {{run_totals}} LEFT JOIN {{stored_day_verdicts}} USING (run_date)
    WHERE campaign_id = 'winback'
)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (run_id, run_date))))
