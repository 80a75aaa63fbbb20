SELECT i.*, p.product_category_name, p.product_category_name_english
FROM returned_items i
LEFT JOIN translated_products p ON i.product_id IS NOT DISTINCT FROM p.product_id
