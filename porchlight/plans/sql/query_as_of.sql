SELECT subscription_status, DATE '2026-04-29' AS run_date, count(*) AS profiles,
       count(*) FILTER (dnd_until >= '2026-04-29 05:00:00') AS not_to_disturb
FROM renter_profiles GROUP BY ALL
