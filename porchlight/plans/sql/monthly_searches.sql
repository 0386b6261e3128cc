-- Every renter's exact number of searches per month, beside the month's total.
SELECT date_trunc('month', event_timestamp)::DATE AS month_start, renter_id,
       sum(count(*)) OVER (PARTITION BY month_start)::BIGINT AS month_searches, count(*) AS searches
FROM renter_activity
WHERE event_type = 'search' AND renter_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY month_start, renter_id
