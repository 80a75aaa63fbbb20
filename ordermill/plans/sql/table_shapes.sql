SELECT
    table_name,
    row_count,
    count(*)::INT AS column_count,
    string_agg(column_name, ',' ORDER BY column_position) AS column_names
FROM source_columns GROUP BY ALL
