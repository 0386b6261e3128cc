SELECT * EXCLUDE (scores_seen) FROM {{stream_latest_scores}} WHERE scored_at >= '2026-04-22 05:00:00'
