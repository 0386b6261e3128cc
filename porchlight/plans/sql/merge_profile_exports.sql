WITH winners AS (
    SELECT * EXCLUDE (file_name, line_no, verdict) FROM {{load_profile_exports}}
    WHERE renter_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY renter_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, if(renter_id IN (SELECT renter_id FROM renter_profiles), 'UPDATED', 'INSERTED') AS action
FROM winners
UNION ALL
SELECT *, 'KEPT' FROM renter_profiles ANTI JOIN winners USING (renter_id)
