-- Scores that have a renter and a time. The lower its `age`, the more a score counts as newest.
SELECT *, row_number() OVER (
    PARTITION BY renter_id
    ORDER BY scored_at DESC, model_version DESC, predicted_conversion_probability DESC) AS age
FROM (
    SELECT * REPLACE (
        if(isnan(predicted_conversion_probability), NULL, predicted_conversion_probability)
            AS predicted_conversion_probability)
    FROM renter_send_scores WHERE renter_id IS NOT NULL AND scored_at IS NOT NULL
)
