-- An expression over `status_code` and `body`.
CASE WHEN status_code = 200 AND json_type(try_cast(body AS JSON), '$.total_skipped') LIKE '%BIGINT'
     THEN (try_cast(body AS JSON) ->> '$.total_skipped')::BIGINT ELSE 0 END
