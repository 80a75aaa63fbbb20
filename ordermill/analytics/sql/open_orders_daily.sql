WITH spans AS (
    SELECT
        order_purchase_timestamp::DATE AS bought,
        order_delivered_customer_date::DATE AS delivered,
        order_estimated_delivery_date::DATE AS promised
    FROM first_headers
    WHERE bought IS NOT NULL
        AND coalesce(delivery_days, 0) >= 0
        AND lower(order_status) IS DISTINCT FROM 'canceled'
), calendar AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM spans
)
SELECT
    calendar_day,
    count(*) FILTER (bought = calendar_day) AS purchased_count,
    count(*) FILTER (delivered = calendar_day) AS delivered_count,
    count(*) FILTER (coalesce(delivered > calendar_day, true)) AS open_count,
    count(*) FILTER (coalesce(delivered > calendar_day, true) AND promised < calendar_day)
        AS overdue_count
FROM calendar JOIN spans ON bought <= calendar_day
GROUP BY ALL
