-- The audience, with each of its three tables shadowed by that table after the load.
WITH loaded_profiles AS {{merge_profile_exports}},
loaded_suppressions AS {{merge_suppression_exports}},
loaded_activity AS {{activity_with_exports}}
FROM (
    WITH renter_profiles AS (FROM loaded_profiles),
    suppression_list AS (FROM loaded_suppressions),
    renter_activity AS (FROM loaded_activity)
    FROM {{build_audience}}
)
