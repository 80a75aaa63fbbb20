SELECT
    product_category_name_english AS product_category,
    (row_number() OVER (category ORDER BY sum(item_total) DESC, product_id))::INT AS revenue_rank,
    product_id,
    sum(item_total)::DOUBLE AS revenue,
    count(*) AS item_rows,
    revenue / nullif(sum(sum(item_total)) OVER category, 0) AS revenue_share
FROM fact_rows WHERE product_category IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_category, product_id
WINDOW category AS (PARTITION BY product_category)
QUALIFY revenue_rank <= 10
