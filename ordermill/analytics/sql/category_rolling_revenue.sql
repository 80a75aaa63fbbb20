WITH daily AS (
    SELECT
        product_category_name_english AS product_category,
        order_purchase_timestamp::DATE AS purchase_date,
        sum(item_total) AS amount
    FROM fact_rows WHERE product_category IS NOT NULL AND purchase_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.product_category,
    d.purchase_date,
    d.amount::DOUBLE AS revenue,
    (sum(e.amount) FILTER (d.purchase_date - e.purchase_date < 7))::DOUBLE AS revenue_7d,
    sum(e.amount)::DOUBLE AS revenue_28d
FROM daily d
JOIN daily e ON d.product_category = e.product_category
    AND d.purchase_date - e.purchase_date BETWEEN 0 AND 27
GROUP BY ALL
