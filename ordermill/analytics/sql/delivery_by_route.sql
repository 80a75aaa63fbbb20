SELECT
    seller_state,
    customer_state,
    count(*) AS item_rows,
    avg(plausible_days) AS avg_days,
    quantile_cont(plausible_days, 0.5) AS p50_days,
    quantile_cont(plausible_days, 0.9) AS p90_days,
    count(*) FILTER (days_late > 0) AS late_rows
FROM routed_items WHERE plausible_days IS NOT NULL
GROUP BY ALL
