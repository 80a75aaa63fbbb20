WITH counts(section, table_name, metric, number) AS (
    SELECT 'source', table_name,
        unnest(['rows', 'columns', 'missing_values']),
        unnest([max(row_count), count(*), sum(missing_values)::BIGINT])
    FROM source_columns GROUP BY table_name
    UNION ALL SELECT 'result', result_name, 'rows', row_count FROM result_summaries
)
SELECT section, table_name, metric, number::DOUBLE AS value, format('{:,}', number) AS display
FROM counts
UNION ALL
SELECT 'headline', 'monthly_revenue', 'total_revenue', total, format('{:,.2f}', total)
FROM (SELECT coalesce(sum(revenue), 0)::DOUBLE AS total FROM revenue_by_month)
UNION ALL
SELECT 'headline', 'top_categories', 'top_category', NULL,
    first(product_category ORDER BY revenue DESC, product_category)
FROM ten_best_categories
UNION ALL
SELECT 'headline', 'delivery_metrics', 'mean_delivery_days', days, format('{:.1f}', days)
FROM (SELECT avg(avg_delivery_days) AS days FROM delivery_by_month)
