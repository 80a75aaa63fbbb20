SELECT
    product_category_name,
    CASE
        WHEN product_category_name IS NULL THEN 'no_category'
        WHEN product_category_name IN (SELECT product_category_name FROM category_translation)
            THEN 'null_translation'
        ELSE 'not_listed'
    END AS cause,
    count(DISTINCT product_id) AS product_count,
    count(*) AS item_rows,
    sum(item_total)::DOUBLE AS revenue
FROM fact_rows WHERE product_category_name_english IS NULL
GROUP BY product_category_name
