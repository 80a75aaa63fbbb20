SELECT
    product_id,
    product_category_name_english AS product_category,
    'product_category_name_english' AS taken_from
FROM translated_products
