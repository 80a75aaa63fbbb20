WITH time_columns(table_name, column_name, texts) AS (
    SELECT 'order_headers', unnest([
        ('order_purchase_timestamp'), ('order_delivered_carrier_date'),
        ('order_delivered_customer_date'), ('order_estimated_delivery_date')
    ]), unnest([
        list(order_purchase_timestamp), list(order_delivered_carrier_date),
        list(order_delivered_customer_date), list(order_estimated_delivery_date)
    ])
    FROM order_headers
    UNION ALL SELECT 'order_items', 'shipping_limit_date', list(shipping_limit_date)
    FROM order_items
    UNION ALL SELECT 'order_reviews', 'review_creation_date', list(review_creation_date)
    FROM order_reviews
    UNION ALL SELECT 'order_reviews', 'review_answer_timestamp', list(review_answer_timestamp)
    FROM order_reviews
), cells AS (
    SELECT column_name, unnest(texts) AS text, true AS is_cell FROM time_columns
)
SELECT
    table_name,
    column_name,
    count(is_cell) - count(text) AS null_count,
    count(value) AS parsed_count,
    count(text) - count(value) AS failed_count,
    min(value) AS earliest,
    max(value) AS latest
FROM time_columns LEFT JOIN cells USING (column_name) LEFT JOIN valid_times USING (text)
GROUP BY ALL
