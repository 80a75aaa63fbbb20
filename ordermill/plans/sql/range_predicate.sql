SELECT
    index AS source_index, order_id, coalesce(delivery_days BETWEEN 0 AND 365, false) AS in_range
FROM parsed_headers
