WITH contacts AS (
    SELECT campaign_id, run_date, renter_id, min(sent_at) AS contacted_at
    FROM {{accepted_sends}} GROUP BY ALL HAVING contacted_at <= '2026-04-22 05:00:00'
)
SELECT campaign_id, {{bucket_of_score}} AS score_bucket, count(*) AS contacts,
       count(*) - count(predicted_conversion_probability) AS unscored,
       count(*) FILTER (converted) AS conversions, avg(converted::INT) AS conversion_rate
FROM (
    SELECT campaign_id,
        (SELECT arg_min_null(predicted_conversion_probability, age) FROM {{ranked_scores}} s
         WHERE s.renter_id = c.renter_id
           AND scored_at BETWEEN contacted_at - INTERVAL 7 DAY AND contacted_at
        ) AS predicted_conversion_probability,
        EXISTS (FROM {{signed_leases}} l WHERE l.renter_id = c.renter_id
                AND signed_at > contacted_at AND signed_at <= contacted_at + INTERVAL 7 DAY) AS converted
    FROM contacts c
)
GROUP BY ALL
