WITH sold AS (
    SELECT seller_id, order_id, sum(item_total) AS amount
    FROM parsed_items WHERE seller_id IS NOT NULL GROUP BY ALL
), scores AS (
    SELECT seller_id, avg(review_score) AS avg_review_score
    FROM sold JOIN order_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT
    seller_id,
    seller_state,
    sum(amount)::DOUBLE AS revenue,
    count(order_id) AS order_count,
    avg(plausible_days) AS avg_delivery_days,
    avg((days_late > 0)::INT) AS late_share,
    avg_review_score
FROM sold
LEFT JOIN first_headers USING (order_id)
LEFT JOIN first_sellers USING (seller_id)
LEFT JOIN scores USING (seller_id)
GROUP BY ALL
