SELECT run_date, count(*) AS row_count, count(DISTINCT renter_id) AS renters,
       sum(search_count)::BIGINT AS search_total
FROM audience_stage a
ANTI JOIN suppression_list o ON o.renter_id = a.renter_id AND run_date = '2026-04-28'
WHERE run_date <> '2026-04-27'
GROUP BY ALL
