WITH judged AS (
    SELECT *, CASE
        WHEN len(fields) IS DISTINCT FROM 9 THEN 'BAD_SHAPE'
        WHEN fields[6] NOT IN ('True', 'False') OR fields[7] NOT IN ('True', 'False')
          OR list_count(list_select(fields, [4, 8, 9])) > list_count(list_select(times, [4, 8, 9]))
        THEN 'BAD_VALUE' ELSE 'LOADED' END AS verdict
    FROM {{export_records}} WHERE feed = 'profiles'
)
SELECT file_name, line_no, verdict, fields[1] AS renter_id, fields[2] AS email, fields[3] AS phone,
       times[4] AS last_login, fields[5] AS subscription_status, fields[6] = 'True' AS sms_consent,
       fields[7] = 'True' AS email_consent, times[8] AS dnd_until, times[9] AS created_at
FROM judged WHERE verdict = 'LOADED'
UNION ALL BY NAME
SELECT file_name, line_no, verdict FROM judged WHERE verdict <> 'LOADED'
