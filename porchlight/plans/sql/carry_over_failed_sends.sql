-- After each run, `state` has a row for every renter whom any of the runs lists.
WITH RECURSIVE members AS (
    SELECT run_ts::DATE AS run_date, renter_id
    FROM (SELECT TIMESTAMPTZ '2026-04-29 05:00:00' + to_days(n::INT) AS run_ts FROM range(3) t(n))
    JOIN renter_profiles p
      ON last_login < run_ts - INTERVAL 30 DAYS AND (dnd_until IS NULL OR dnd_until < run_ts)
    WHERE subscription_status = 'churned' AND phone <> '' AND sms_consent
      AND NOT EXISTS (FROM suppression_list s WHERE s.renter_id = p.renter_id)
      AND 3 <= (
          SELECT count(*) FROM renter_activity a
          WHERE a.renter_id = p.renter_id AND event_type = 'search'
            AND event_timestamp >= run_ts - INTERVAL 90 DAYS
      )
),
sizes AS (
    SELECT run_date, count(*) AS total_today FROM audience_stage
    WHERE run_date < '2026-04-29' GROUP BY ALL
    UNION ALL SELECT run_date, count(*) FROM members GROUP BY ALL
),
listed AS (
    SELECT DISTINCT run_date, renter_id, status FROM members JOIN {{size_verdicts}} USING (run_date)
),
outcomes AS {{slot_outcomes}},
logged AS (
    SELECT renter_id, arg_max(status_code IS DISTINCT FROM 200, (finished_at, batch_id)) AS owed
    FROM (SELECT *, unnest(recipients) AS renter_id FROM send_batches WHERE campaign_id = 'winback')
    GROUP BY ALL
),
state AS (
    SELECT DISTINCT DATE '2026-04-28' AS run_date, renter_id, false AS carried_over,
           NULL::BIGINT AS batch_no, NULL::VARCHAR AS outcome, coalesce(owed, false) AS owed
    FROM listed LEFT JOIN logged USING (renter_id)
    UNION ALL
    SELECT run_date, renter_id, was_owed, batch_no, if(status <> 'OK', 'BLOCKED', outcomes.outcome),
           coalesce(outcomes.outcome <> 'SENT', was_owed)
    FROM (
        SELECT s.run_date + 1 AS run_date, s.renter_id, owed AS was_owed, status,
               CASE WHEN status = 'OK' THEN
                   (row_number() OVER (PARTITION BY status ORDER BY owed DESC, s.renter_id) - 1) // 100
               END AS batch_no
        FROM state s LEFT JOIN listed l ON l.run_date = s.run_date + 1 AND l.renter_id = s.renter_id
        WHERE s.run_date < '2026-05-01'
    )
    LEFT JOIN outcomes ON slot = batch_no % 200
)
SELECT strftime(run_date, '%Y%m%d') AS day_key, renter_id, carried_over, batch_no, outcome
FROM state WHERE outcome IS NOT NULL
