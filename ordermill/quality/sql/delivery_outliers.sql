SELECT
    index AS source_index,
    order_id,
    delivery_days,
    CASE
        WHEN delivery_days < 0 THEN 'negative'
        WHEN delivery_days > 365 THEN 'over_365'
        ELSE 'no_purchase_time'
    END AS reason
FROM parsed_headers
WHERE order_delivered_customer_date IS NOT NULL AND plausible_days IS NULL
