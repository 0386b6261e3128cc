SELECT batch_id, {{outcome_of_status}} AS outcome,
       strftime(finished_at, '%Y-%m-%dT%H:%M:%S.%f') AS finished_at,
       if(json_type(doc, '$.total_skipped') LIKE '%BIGINT', doc ->> '$.total_skipped', '0')::BIGINT
           AS total_skipped
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM send_batches)
