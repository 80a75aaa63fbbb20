WITH stages(stage_no, stage, row_count, amount) AS (
    SELECT 1, 'items', count(*), sum(item_total) FROM parsed_items
    UNION ALL SELECT 2, 'with_order', count(*), sum(item_total)
    FROM parsed_items i SEMI JOIN order_headers h ON i.order_id IS NOT DISTINCT FROM h.order_id
    UNION ALL SELECT 3, 'joined', count(*), sum(item_total)
    FROM parsed_items i JOIN order_headers h ON i.order_id IS NOT DISTINCT FROM h.order_id
    UNION ALL SELECT 4, 'fact', count(*), sum(item_total) FROM fact_rows
    UNION ALL SELECT 5, 'categorised', count(*), sum(item_total)
    FROM fact_rows WHERE product_category_name_english IS NOT NULL
    UNION ALL SELECT 6, 'top_ten', count(*), sum(item_total)
    FROM fact_rows SEMI JOIN ten_best_categories ON product_category = product_category_name_english
)
SELECT
    stage_no,
    stage,
    row_count,
    coalesce(amount, 0)::DOUBLE AS revenue,
    (coalesce(amount, 0) - lag(coalesce(amount, 0)) OVER (ORDER BY stage_no))::DOUBLE
        AS revenue_change
FROM stages
