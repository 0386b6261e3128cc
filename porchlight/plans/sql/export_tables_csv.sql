WITH cells AS (
    SELECT 'renter_profiles' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM renter_profiles)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'renter_activity', * FROM (SELECT COLUMNS(*)::VARCHAR FROM renter_activity)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'suppression_list', * FROM (SELECT COLUMNS(*)::VARCHAR FROM suppression_list)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, ordinal_position::INT AS position,
       count(cells.column_name) AS row_count, row_count - count(nullif(cell, '')) AS null_count,
       count(DISTINCT nullif(cell, '')) AS distinct_count,
       if(data_type = 'VARCHAR', coalesce(sum(length(cell)), 0), NULL)::BIGINT AS char_count
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('renter_profiles', 'renter_activity', 'suppression_list')
GROUP BY table_name, column_name, ordinal_position, data_type
