WITH figures AS (
    SELECT *, try_cast(body AS JSON) AS doc,
        if(json_type(doc, '$.total_sent') LIKE '%BIGINT', doc ->> '$.total_sent', NULL)::BIGINT AS sent,
        if(json_type(doc, '$.total_failed') LIKE '%BIGINT', doc ->> '$.total_failed', NULL)::BIGINT
            AS failed,
        sent + failed IS NOT NULL AS readable
    FROM {{logged_batches}} WHERE accepted
)
SELECT campaign_id, run_date, count(*) AS batches, sum(size)::BIGINT AS counted_sent,
       count(*) FILTER (NOT readable) AS unreadable_batches,
       sum(if(readable, sent, 0))::BIGINT AS reported_sent,
       sum(if(readable, failed, 0))::BIGINT AS reported_failed,
       sum(if(readable, skipped, 0))::BIGINT AS reported_skipped,
       count(*) FILTER (sent + failed + skipped <> size) AS mismatched_batches
FROM figures GROUP BY ALL
