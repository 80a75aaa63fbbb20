SELECT first(product_category ORDER BY revenue DESC, product_category) AS top_category
FROM revenue_by_category
