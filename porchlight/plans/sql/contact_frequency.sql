SELECT renter_id, count(*) AS sends, count(DISTINCT campaign_id) AS campaigns,
       count(DISTINCT sent_at::DATE) AS days_contacted, max(sent_at) AS last_sent_at,
       max(week_load) AS peak_week_sends,
       first(sent_at ORDER BY week_load DESC, sent_at) AS peak_week_end
FROM (
    SELECT *, count(*) OVER (PARTITION BY renter_id ORDER BY epoch_us(sent_at)
                             RANGE 168 * 3600000000 - 1 PRECEDING) AS week_load
    FROM {{accepted_sends}}
)
GROUP BY ALL
