SELECT renter_id, search_count,
       coalesce(array_to_string(failed, ','), '') AS failed_rules, len(failed) = 0 AS eligible
FROM {{profile_verdicts}}
