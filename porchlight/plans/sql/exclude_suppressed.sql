SELECT * FROM audience_stage ANTI JOIN suppression_list USING (renter_id)
