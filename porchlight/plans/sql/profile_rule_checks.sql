SELECT renter_id, DATE '2026-04-29' - last_login::DATE AS days_since_login,
       'churned' NOT IN failed AS churned, 'phone' NOT IN failed AS phone,
       'consent' NOT IN failed AS consent, 'inactive' NOT IN failed AS inactive,
       'no_dnd' NOT IN failed AS no_dnd
FROM {{profile_verdicts}}
