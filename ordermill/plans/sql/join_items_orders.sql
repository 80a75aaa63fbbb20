SELECT i.*, h.* EXCLUDE (order_id)
FROM returned_items i JOIN returned_headers h ON i.order_id IS NOT DISTINCT FROM h.order_id
