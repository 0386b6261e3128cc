-- The fields of each export line, null unless it is well formed, and which of them are times.
SELECT *,
    list_transform(fields, lambda f: if(
        regexp_full_match(f, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{6})?') AND f > '0001',
        try_cast(f AS TIMESTAMP)::TIMESTAMPTZ, NULL)) AS times
FROM (
    SELECT *, if(regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+'),
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')),
        NULL) AS fields
    FROM export_lines WHERE line_no > 1
)
