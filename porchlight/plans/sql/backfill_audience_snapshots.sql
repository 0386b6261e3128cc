WITH runs AS (SELECT TIMESTAMPTZ '2026-03-30 05:00:00' + to_days(n) AS run_ts FROM range(31) t(n)),
searches AS (
    SELECT run_ts, renter_id, count(*) AS search_count
    FROM runs JOIN renter_activity ON event_timestamp BETWEEN run_ts - INTERVAL 90 DAY AND run_ts
    WHERE event_type = 'search'
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT run_ts::DATE AS run_date, renter_id, email, phone, last_login, searches.search_count,
       run_ts::DATE - last_login::DATE AS days_since_login
FROM {{profile_verdicts}} JOIN searches USING (renter_id)
WHERE list_has_all(['inactive', 'searches', 'no_dnd'], failed)
  AND last_login < run_ts - INTERVAL 30 DAY AND coalesce(dnd_until < run_ts, true)
