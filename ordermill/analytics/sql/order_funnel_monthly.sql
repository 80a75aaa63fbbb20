WITH steps AS (
    SELECT *,
        epoch(value - order_purchase_timestamp) / 86400 AS approval,
        epoch(order_delivered_carrier_date - value) / 86400 AS handling,
        epoch(order_delivered_customer_date - order_delivered_carrier_date) / 86400 AS transit
    FROM first_headers LEFT JOIN valid_times ON text = order_approved_at
)
SELECT
    year_month,
    count(*) AS order_count,
    count(value) AS approved_count,
    count(order_delivered_carrier_date) AS shipped_count,
    count(order_delivered_customer_date) AS delivered_count,
    avg(approval) FILTER (approval >= 0) AS avg_approval_days,
    avg(handling) FILTER (handling >= 0) AS avg_handling_days,
    avg(transit) FILTER (transit >= 0) AS avg_transit_days,
    count(*) FILTER (approval < 0 OR handling < 0 OR transit < 0) AS out_of_order_count
FROM steps GROUP BY ALL
