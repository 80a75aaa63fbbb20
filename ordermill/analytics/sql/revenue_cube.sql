SELECT
    grouping(year_month, customer_state, product_category_name_english)::INT AS rolled_up,
    year_month,
    customer_state,
    product_category_name_english AS product_category,
    sum(item_total)::DOUBLE AS revenue,
    count(*) AS item_rows,
    count(DISTINCT order_id) AS order_count
FROM fact_rows
GROUP BY CUBE (year_month, customer_state, product_category_name_english)
HAVING item_rows > 0
