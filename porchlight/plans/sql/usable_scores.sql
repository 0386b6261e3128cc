SELECT DISTINCT * FROM renter_send_scores
WHERE COLUMNS(*) IS NOT NULL AND predicted_conversion_probability BETWEEN 0 AND 1
