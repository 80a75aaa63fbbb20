SELECT product_category, revenue::DOUBLE AS revenue
FROM ten_best_categories
ORDER BY revenue DESC, product_category
