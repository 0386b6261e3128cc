SELECT run_date, batch_no, count(*)::INT AS recipients,
       string_agg(renter_id, ',' ORDER BY renter_id) AS renter_ids,
       sum(search_count)::BIGINT AS search_total
FROM (
    SELECT *, (dense_rank() OVER (PARTITION BY run_date ORDER BY renter_id) - 1) // 100 AS batch_no
    FROM audience_stage
    QUALIFY row_number() OVER (
        PARTITION BY run_date, renter_id ORDER BY last_login DESC, search_count DESC) = 1
)
GROUP BY ALL
