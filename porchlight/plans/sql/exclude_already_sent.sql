SELECT run_date, renter_id FROM audience_stage
EXCEPT
SELECT run_date, renter_id FROM {{accepted_sends}} WHERE campaign_id = 'winback'
