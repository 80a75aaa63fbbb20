SELECT index AS source_index, order_id, order_purchase_timestamp AS exported, value AS parsed
FROM order_headers LEFT JOIN valid_times ON text = order_purchase_timestamp
