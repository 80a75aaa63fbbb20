WITH known AS (
    SELECT try_strptime(year_month, '%Y-%m') AS start, revenue FROM revenue_by_month
), series AS (
    SELECT start, coalesce(revenue, 0) AS amount
    FROM (
        SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM known
    )
    LEFT JOIN known USING (start)
)
SELECT
    strftime(start, '%Y-%m') AS year_month,
    amount::DOUBLE AS revenue,
    revenue / nullif(lag(amount, 1) OVER (ORDER BY start), 0) - 1 AS growth_mom,
    revenue / nullif(lag(amount, 12) OVER (ORDER BY start), 0) - 1 AS growth_yoy,
    (sum(amount) OVER (PARTITION BY year(start) ORDER BY start))::DOUBLE AS revenue_ytd
FROM series
