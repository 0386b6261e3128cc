SELECT campaign_id, sum(COLUMNS(['batches', 'total_sent', 'total_failed', 'total_skipped']))::BIGINT
FROM {{run_totals}} GROUP BY campaign_id
