SELECT * EXCLUDE (age), {{bucket_of_score}} AS score_bucket,
       count(*) OVER (PARTITION BY renter_id) AS scores_seen
FROM {{ranked_scores}}
QUALIFY age = 1
