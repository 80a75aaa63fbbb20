SELECT * EXCLUDE (index), NULL::BIGINT AS last_change_id
FROM order_headers ANTI JOIN order_changes USING (order_id)
WHERE order_id IS NOT NULL
QUALIFY index = min(index) OVER (PARTITION BY order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_type, changed_at, received_at), change_id AS last_change_id
FROM latest_changes WHERE change_type != 'delete'
