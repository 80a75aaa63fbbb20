WITH order_categories AS (
    SELECT DISTINCT order_id, product_category_name_english AS product_category
    FROM order_items
    JOIN first_products USING (product_id)
    JOIN category_translation USING (product_category_name)
    WHERE product_category IS NOT NULL
)
SELECT
    product_category,
    count(*) AS review_rows,
    avg(review_score) AS avg_review_score,
    count(*) FILTER (review_score = 1) AS score_1,
    count(*) FILTER (review_score = 2) AS score_2,
    count(*) FILTER (review_score = 3) AS score_3,
    count(*) FILTER (review_score = 4) AS score_4,
    count(*) FILTER (review_score = 5) AS score_5
FROM order_reviews JOIN order_categories USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY ALL
