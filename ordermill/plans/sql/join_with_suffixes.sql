SELECT
    c.change_id,
    c.order_id,
    c.order_status AS order_status_x,
    c.order_delivered_customer_date AS order_delivered_customer_date_x,
    h.customer_id,
    h.order_status AS order_status_y,
    h.order_delivered_customer_date AS order_delivered_customer_date_y
FROM order_changes c LEFT JOIN order_headers h ON c.order_id IS NOT DISTINCT FROM h.order_id
