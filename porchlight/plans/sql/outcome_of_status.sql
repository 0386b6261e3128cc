-- An expression over `status_code`.
CASE status_code WHEN 200 THEN 'SENT' WHEN 429 THEN 'RATE_LIMITED' ELSE 'FAILED' END
