WITH links(child_table, child_column, children, parents) AS (
    SELECT 'order_items', 'order_id', list(order_id), (SELECT list(order_id) FROM order_headers)
    FROM order_items
    UNION ALL SELECT 'order_pymts', 'order_id', list(order_id),
        (SELECT list(order_id) FROM order_headers) FROM order_pymts
    UNION ALL SELECT 'order_reviews', 'order_id', list(order_id),
        (SELECT list(order_id) FROM order_headers) FROM order_reviews
    UNION ALL SELECT 'order_items', 'product_id', list(product_id),
        (SELECT list(product_id) FROM products) FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', list(seller_id),
        (SELECT list(seller_id) FROM sellers) FROM order_items
    UNION ALL SELECT 'order_headers', 'customer_id', list(customer_id),
        (SELECT list(customer_id) FROM customers) FROM order_headers
    UNION ALL SELECT 'products', 'product_category_name', list(product_category_name),
        (SELECT list(product_category_name) FROM category_translation) FROM products
    UNION ALL SELECT 'customers', 'customer_zip_prefix', list(customer_zip_prefix),
        (SELECT list(geo_zip_prefix) FROM geoloc) FROM customers
    UNION ALL SELECT 'sellers', 'seller_zip_prefix', list(seller_zip_prefix),
        (SELECT list(geo_zip_prefix) FROM geoloc) FROM sellers
), child_keys AS (
    SELECT *, count(*) AS uses
    FROM (SELECT child_table, child_column, unnest(children) AS key FROM links) GROUP BY ALL
), parent_keys AS (
    SELECT DISTINCT child_table, child_column, unnest(parents) AS key, true AS listed FROM links
)
SELECT
    child_table,
    child_column,
    coalesce(sum(uses), 0)::BIGINT AS row_count,
    coalesce(sum(uses) FILTER (key IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(uses) FILTER (key IS NOT NULL AND listed IS NULL), 0)::BIGINT AS orphan_rows,
    count(key) FILTER (listed IS NULL) AS orphan_keys,
    count(key) FILTER (uses IS NULL) AS unused_keys
FROM links
LEFT JOIN (FROM child_keys NATURAL FULL JOIN parent_keys) USING (child_table, child_column)
GROUP BY ALL
