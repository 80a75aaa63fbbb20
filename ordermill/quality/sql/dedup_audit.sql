WITH counts(table_name, key_column, rows_before, rows_after) AS (
    SELECT 'customers', unnest(['*', 'customer_id']), count(*),
        unnest([count(DISTINCT t), count(DISTINCT [customer_id])])
    FROM (SELECT * EXCLUDE (index) FROM customers) t
    UNION ALL SELECT 'order_headers', unnest(['*', 'order_id']), count(*),
        unnest([count(DISTINCT t), count(DISTINCT [order_id])])
    FROM (SELECT * EXCLUDE (index) FROM order_headers) t
    UNION ALL SELECT 'products', unnest(['*', 'product_id']), count(*),
        unnest([count(DISTINCT t), count(DISTINCT [product_id])])
    FROM (SELECT * EXCLUDE (index) FROM parsed_products) t
    UNION ALL SELECT 'sellers', unnest(['*', 'seller_id']), count(*),
        unnest([count(DISTINCT t), count(DISTINCT [seller_id])])
    FROM (SELECT * EXCLUDE (index) FROM sellers) t
    UNION ALL SELECT 'category_translation', unnest(['*', 'product_category_name']), count(*),
        unnest([count(DISTINCT t), count(DISTINCT [product_category_name])])
    FROM (SELECT * EXCLUDE (index) FROM category_translation) t
    UNION ALL SELECT 'order_reviews', unnest(['*', 'review_id']), count(*),
        unnest([count(DISTINCT t), count(DISTINCT [review_id])])
    FROM (SELECT * EXCLUDE (index) FROM order_reviews) t
    UNION ALL SELECT 'geoloc', '*', count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (index) FROM parsed_geoloc) t
    UNION ALL SELECT 'order_items', '*', count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (index) FROM order_items) t
    UNION ALL SELECT 'order_pymts', '*', count(*), count(DISTINCT t) FROM order_pymts t
)
SELECT *, rows_before - rows_after AS rows_removed FROM counts
