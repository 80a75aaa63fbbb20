SELECT
    index AS source_index,
    order_id,
    order_purchase_timestamp IS NULL AS lacks_purchase_time,
    order_delivered_customer_date IS NOT NULL AS has_delivery_time
FROM parsed_headers
