SELECT * FROM returned_fact WHERE order_delivered_customer_date IS NOT NULL
