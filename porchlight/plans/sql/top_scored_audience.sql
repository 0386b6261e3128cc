SELECT row_number() OVER (ORDER BY predicted_conversion_probability DESC, renter_id) AS priority, *
FROM (SELECT DISTINCT renter_id, predicted_conversion_probability, score_bucket
      FROM {{build_scored_audience}})
QUALIFY priority <= (count(*) OVER () + 9) // 10
