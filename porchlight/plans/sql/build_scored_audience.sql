SELECT * EXCLUDE (scored_at) REPLACE (coalesce(score_bucket, 'LOW') AS score_bucket)
FROM {{build_audience}} LEFT JOIN {{latest_scores}} USING (renter_id)
