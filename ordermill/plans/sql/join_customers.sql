SELECT h.*, c.customer_city, c.customer_state
FROM returned_headers h
LEFT JOIN first_customers c ON h.customer_id IS NOT DISTINCT FROM c.customer_id
