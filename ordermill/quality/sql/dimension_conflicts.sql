WITH records(table_name, key_value, index, record) AS (
    SELECT 'customers', customer_id, index, to_json(t) FROM customers t
    UNION ALL SELECT 'sellers', seller_id, index, to_json(t) FROM sellers t
    UNION ALL SELECT 'products', product_id, index, to_json(t) FROM parsed_products t
), cells AS (
    SELECT *,
        first(value) OVER (PARTITION BY table_name, key_value, column_name ORDER BY index) AS kept
    FROM (
        SELECT table_name, key_value, index,
            unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS value
        FROM records WHERE key_value IS NOT NULL
    )
)
SELECT
    table_name,
    key_value,
    column_name,
    count(DISTINCT [value]) AS distinct_values,
    count(*) AS row_count,
    count(*) FILTER (value IS DISTINCT FROM kept) AS differing_rows,
    bool_and(kept IS NULL) AS kept_is_null
FROM cells WHERE column_name != 'index'
GROUP BY ALL HAVING distinct_values > 1
