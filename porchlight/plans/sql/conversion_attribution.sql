SELECT l.renter_id, signed_at, count(DISTINCT batch_id) OVER lease AS touches,
       campaign_id, batch_id, sent_at
FROM {{signed_leases}} l LEFT JOIN {{accepted_sends}} s
  ON s.renter_id = l.renter_id AND sent_at < signed_at AND sent_at >= signed_at - INTERVAL 7 DAY
WINDOW lease AS (PARTITION BY l.renter_id, signed_at)
QUALIFY row_number() OVER (lease ORDER BY sent_at DESC, batch_id DESC) = 1
