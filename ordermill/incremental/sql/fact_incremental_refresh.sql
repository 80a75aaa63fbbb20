WITH headers(is_after, order_id, year_month) AS (
    SELECT false, order_id, year_month FROM parsed_headers
    UNION ALL
    SELECT true, order_id, year_month FROM parsed_headers ANTI JOIN order_changes USING (order_id)
    UNION ALL SELECT true, order_id, coalesce(strftime(value, '%Y-%m'), 'NaT')
    FROM latest_changes LEFT JOIN valid_times ON text = order_purchase_timestamp
    WHERE change_type != 'delete'
)
SELECT
    year_month,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    sum(if(is_after, 0, item_total))::DOUBLE AS revenue_before,
    sum(if(is_after, item_total, 0))::DOUBLE AS revenue_after,
    count(c.order_id) > 0 AS touched
FROM parsed_items i
JOIN headers h ON i.order_id IS NOT DISTINCT FROM h.order_id
LEFT JOIN translated_products p ON i.product_id IS NOT DISTINCT FROM p.product_id
LEFT JOIN latest_changes c ON c.order_id = i.order_id
GROUP BY ALL
