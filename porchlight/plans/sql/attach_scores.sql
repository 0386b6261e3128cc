SELECT * EXCLUDE (scored_at, run_date) REPLACE (coalesce(score_bucket, 'LOW') AS score_bucket), run_date
FROM audience_stage LEFT JOIN {{latest_scores}} USING (renter_id)
