SELECT
    table_name,
    column_name,
    row_count,
    missing_values,
    missing_values / nullif(row_count, 0) AS missing_share
FROM source_columns
