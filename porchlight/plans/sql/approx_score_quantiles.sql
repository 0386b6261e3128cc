SELECT model_version, scored_at::DATE AS score_date, count(*) AS scores
FROM renter_send_scores
WHERE model_version IS NOT NULL AND scored_at IS NOT NULL
  AND predicted_conversion_probability BETWEEN 0 AND 1
GROUP BY ALL
