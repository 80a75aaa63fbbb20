SELECT
    'monthly_revenue' AS result_name, 'year_month,revenue' AS column_names,
    year_month AS label, revenue::DOUBLE AS value
FROM revenue_by_month
UNION ALL SELECT 'top_categories', 'product_category,revenue', * FROM ten_best_categories
UNION ALL SELECT 'delivery_metrics', 'year_month,avg_delivery_days', * FROM delivery_by_month
UNION ALL SELECT 'reviews_monthly', 'year_month,avg_review_score', * FROM score_by_month
