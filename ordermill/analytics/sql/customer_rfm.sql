WITH buyers AS (
    SELECT
        customer_id,
        max(order_purchase_timestamp)::DATE AS last_purchase,
        count(DISTINCT order_id) AS frequency,
        coalesce(sum(item_total), 0) AS spent
    FROM first_headers LEFT JOIN parsed_items USING (order_id)
    WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id,
    (max(last_purchase) OVER () - last_purchase)::INT AS recency_days,
    frequency,
    spent::DOUBLE AS monetary,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
