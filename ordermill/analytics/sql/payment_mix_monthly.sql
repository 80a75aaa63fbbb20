WITH payments AS (
    SELECT p.* REPLACE (lower(trim(payment_type, ' ')) AS payment_type),
        coalesce(year_month, 'NaT') AS year_month, coalesce(payment_value, 0) AS amount
    FROM order_pymts p LEFT JOIN first_headers USING (order_id)
)
SELECT
    year_month,
    payment_type,
    count(*) AS payment_rows,
    count(DISTINCT order_id) AS order_count,
    sum(amount)::DOUBLE AS paid,
    avg(payment_installments) AS avg_installments,
    paid / nullif(sum(sum(amount)) OVER (PARTITION BY year_month), 0) AS paid_share
FROM payments GROUP BY year_month, payment_type
