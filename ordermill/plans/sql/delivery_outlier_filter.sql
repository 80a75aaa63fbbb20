SELECT *, epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS delivery_days
FROM returned_fact
WHERE delivery_days BETWEEN 0 AND 365
