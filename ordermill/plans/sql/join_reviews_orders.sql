SELECT r.* EXCLUDE (index), h.order_purchase_timestamp
FROM parsed_reviews r LEFT JOIN parsed_headers h ON r.order_id IS NOT DISTINCT FROM h.order_id
