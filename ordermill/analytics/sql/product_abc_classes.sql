WITH ranked AS (
    SELECT
        product_id,
        sum(item_total) AS amount,
        row_number() OVER best_first AS revenue_rank,
        sum(amount) OVER best_first AS earned,
        sum(amount) OVER () AS total
    FROM parsed_items WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING amount > 0
    WINDOW best_first AS (ORDER BY amount DESC, product_id)
)
SELECT
    product_id,
    amount::DOUBLE AS revenue,
    revenue_rank,
    earned::DOUBLE / total AS cumulative_share,
    CASE
        WHEN earned - amount < 0.80 * total THEN 'A'
        WHEN earned - amount < 0.95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
