WITH checked (table_name, whole, renter_id, ts, valid) AS (
    SELECT 'renter_profiles', to_json(t), renter_id, last_login,
           subscription_status IN ('active', 'churned', 'never_subscribed')
    FROM renter_profiles t
    UNION ALL
    SELECT 'renter_activity', to_json(t), renter_id, event_timestamp,
           {{is_known_event}} AND channel IN ('web', 'ios', 'android')
    FROM renter_activity t
    UNION ALL
    SELECT 'suppression_list', to_json(t), renter_id, suppressed_at,
           suppression_reason IN ('unsubscribed', 'bounced', 'complained', 'dnc_registry')
    FROM suppression_list t
    UNION ALL
    SELECT 'renter_send_scores', to_json(t), renter_id, scored_at,
           predicted_conversion_probability BETWEEN 0 AND 1
    FROM renter_send_scores t
)
SELECT table_name, count(whole) AS row_count, row_count - count(DISTINCT whole) AS repeated_rows,
       count(DISTINCT renter_id) AS renters, row_count - count(renter_id) AS null_ids,
       count(renter_id) FILTER (known IS NULL) AS unknown_ids, row_count - count(ts) AS null_times,
       count(*) FILTER (ts > '2026-04-29 05:00:00') AS future_times,
       count(whole) FILTER (valid IS NOT TRUE) AS bad_values
FROM unnest(['renter_profiles', 'renter_activity', 'suppression_list', 'renter_send_scores'])
     t(table_name)
LEFT JOIN checked USING (table_name)
LEFT JOIN (SELECT DISTINCT renter_id, true AS known FROM renter_profiles) USING (renter_id)
GROUP BY table_name
