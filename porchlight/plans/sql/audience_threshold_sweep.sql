WITH grid AS (
    SELECT *, unnest([14, 30, 60]) AS inactive_days
    FROM (SELECT *, unnest([1, 3, 5, 10]) AS min_searches
          FROM (SELECT unnest([30, 60, 90, 180]) AS lookback_days))
),
searches AS (
    SELECT lookback_days, renter_id, count(*) AS searches
    FROM (SELECT DISTINCT lookback_days FROM grid)
    JOIN renter_activity
      ON event_timestamp >= TIMESTAMPTZ '2026-04-29 05:00:00' - to_days(lookback_days)
    WHERE event_type = 'search'
    GROUP BY ALL
),
candidates AS (
    SELECT lookback_days AS days, renter_id, searches, last_login
    FROM {{profile_verdicts}} JOIN searches USING (renter_id)
    WHERE list_has_all(['inactive', 'searches'], failed)
)
SELECT lookback_days, min_searches, inactive_days,
       count(renter_id) AS audience_size, count(DISTINCT renter_id) AS renters
FROM grid LEFT JOIN candidates
  ON days = lookback_days AND searches >= min_searches
 AND last_login < TIMESTAMPTZ '2026-04-29 05:00:00' - to_days(inactive_days)
GROUP BY ALL
