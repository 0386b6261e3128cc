WITH entries AS (
    SELECT e.file_name, e.line_no, n.line AS next_line,
           regexp_extract(e.line, '^Batch (sent|rate-limited|failed): \[.*\]$', 1, 's') AS word,
           regexp_extract_all(e.line, '\{''renter_id'': ''([^'']*)''', 1) AS ids
    FROM send_log e LEFT JOIN send_log n ON n.file_name = e.file_name AND n.line_no = e.line_no + 1
)
SELECT file_name, line_no, generate_subscripts(ids, 1)::INT AS position, unnest(ids) AS renter_id,
       upper(replace(word, '-', '_')) AS outcome,
       CASE word WHEN 'sent' THEN 200 WHEN 'rate-limited' THEN 429
            ELSE try_cast(regexp_extract(next_line, '^ Error ([0-9]{3}):', 1) AS INT) END AS status_code
FROM entries WHERE word <> ''
