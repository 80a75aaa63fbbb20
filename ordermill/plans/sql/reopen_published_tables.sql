SELECT
    year_month, seller_state,
    count(*) AS item_rows,
    sum(item_total)::DOUBLE AS revenue,
    max(order_purchase_timestamp) AS last_purchase,
    count(DISTINCT customer_unique_id) AS person_count,
    count(*) FILTER (product_id IN (SELECT product_id FROM products)) AS listed_product_rows,
    count(product_category) AS top_category_rows,
    min(revenue_by_month.revenue)::DOUBLE AS month_revenue,
    min(avg_delivery_days) AS avg_delivery_days,
    min(avg_review_score) AS avg_review_score
FROM fact_table
LEFT JOIN first_sellers USING (seller_id)
LEFT JOIN first_customers USING (customer_id)
LEFT JOIN ten_best_categories ON product_category = product_category_name_english
LEFT JOIN revenue_by_month USING (year_month)
LEFT JOIN delivery_by_month USING (year_month)
LEFT JOIN score_by_month USING (year_month)
GROUP BY year_month, seller_state
