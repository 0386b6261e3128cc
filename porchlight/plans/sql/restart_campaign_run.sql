SELECT renter_id, count(*) AS snapshot_rows, 1::BIGINT AS times_sent,
       if((row_number() OVER (ORDER BY renter_id) - 1) // 100 < (count(*) OVER () + 99) // 100 // 2,
          1, 2) AS sent_by_start
FROM {{build_audience}}
GROUP BY renter_id
