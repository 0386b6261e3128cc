SELECT DISTINCT run_date, renter_id, if(listed, 'SUPPRESSED', 'SENT') AS outcome,
       if(listed, 0, 1)::BIGINT AS times_sent
FROM audience_stage
LEFT JOIN (SELECT DISTINCT renter_id, true AS listed FROM suppression_list) USING (renter_id)
