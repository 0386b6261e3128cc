-- The profile rows that pass all seven rules at the run of 2026-04-29 05:00 UTC.
SELECT renter_id, email, phone, last_login, search_count,
       DATE '2026-04-29' - last_login::DATE AS days_since_login
FROM {{profile_verdicts}}
WHERE len(failed) = 0
