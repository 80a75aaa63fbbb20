WITH balances AS (
    SELECT order_id, cost, received, coalesce(received, 0) - coalesce(cost, 0) AS gap
    FROM (SELECT order_id, sum(item_total) AS cost FROM parsed_items GROUP BY ALL)
    FULL JOIN (
        SELECT order_id, sum(coalesce(payment_value, 0)) AS received FROM order_pymts GROUP BY ALL
    ) USING (order_id)
)
SELECT
    order_id,
    coalesce(cost, 0)::DOUBLE AS billed,
    coalesce(received, 0)::DOUBLE AS paid,
    gap::DOUBLE AS difference,
    CASE
        WHEN received IS NULL THEN 'no_payment'
        WHEN cost IS NULL THEN 'no_items'
        WHEN gap < -0.01 THEN 'underpaid'
        WHEN gap > 0.01 THEN 'overpaid'
    END AS finding
FROM balances WHERE order_id IS NOT NULL AND finding IS NOT NULL
