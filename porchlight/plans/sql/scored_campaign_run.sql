WITH buckets (score_bucket, place) AS (VALUES ('HIGH', 1), ('MEDIUM', 2), ('LOW', 3)),
renters AS (
    SELECT *, (row_number() OVER (ORDER BY place, renter_id) - 1) // 100 AS batch_no,
           EXISTS (FROM renter_send_scores s
                   WHERE s.renter_id = a.renter_id AND scored_at::DATE = '2026-04-29') AS fresh
    FROM (SELECT DISTINCT renter_id, score_bucket FROM {{build_scored_audience}}) a
    JOIN buckets USING (score_bucket)
),
gate AS (
    SELECT coverage, if(status = 'OK' AND coverage < 0.5, 'LOW_COVERAGE', status) AS gate_status,
           unnest(['HIGH', 'MEDIUM', 'LOW']) AS score_bucket
    FROM (SELECT status, (SELECT avg(fresh::INT) FROM renters) AS coverage FROM {{run_day_verdict}})
)
SELECT score_bucket, count(renter_id) AS recipients,
       count(*) FILTER (gate_status = 'OK' AND outcome = 'SENT') AS total_sent,
       count(*) FILTER (gate_status = 'OK' AND outcome <> 'SENT') AS total_failed,
       coverage, gate_status
FROM gate LEFT JOIN renters USING (score_bucket) LEFT JOIN {{slot_outcomes}} ON slot = batch_no % 200
GROUP BY ALL
