SELECT index AS source_index, order_id, year_month FROM parsed_headers
