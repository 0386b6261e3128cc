-- The usable scores that are at least a week old, with 1 where a lease followed in that week.
SELECT model_version, predicted_conversion_probability AS p,
       (EXISTS (FROM {{signed_leases}} l WHERE l.renter_id = s.renter_id
                AND signed_at > scored_at AND signed_at <= scored_at + INTERVAL 7 DAY))::INT AS hit
FROM {{usable_scores}} s
WHERE scored_at <= '2026-04-22 05:00:00'
