SELECT renter_id, email, phone, last_login, search_count,
       DATE '2026-04-29' - last_login::DATE AS days_since_login
FROM renter_profiles JOIN {{count_events}} USING (renter_id)
