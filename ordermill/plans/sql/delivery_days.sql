SELECT index AS source_index, order_id, delivery_days FROM parsed_headers
