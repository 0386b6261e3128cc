-- What becomes of a batch in each of the sandbox's 200 slots, with five calls at most.
WITH answers AS (
    SELECT slot, call_no, status_code, body,
           coalesce(min(call_no) FILTER (status_code <> 429) OVER (PARTITION BY slot), 5) AS last_call
    FROM (SELECT slot, unnest([1, 2, 3, 4, 5]) AS call_no FROM range(200) t(slot))
    LEFT JOIN provider_replies USING (slot, call_no)
),
endings AS (
    SELECT slot, count(*)::INT AS calls, count(*) FILTER (status_code = 429)::INT AS rate_limit_hits,
           arg_max(status_code, call_no) AS status_code, arg_max_null(body, call_no) AS body,
           coalesce(sum(2 ** (call_no - (status_code IS NOT NULL)::INT))
                    FILTER (call_no < last_call), 0)::BIGINT AS base_wait_seconds
    FROM answers WHERE call_no <= last_call GROUP BY slot
)
SELECT *, {{outcome_of_status}} AS outcome, {{skipped_in_body}} AS skipped FROM endings
