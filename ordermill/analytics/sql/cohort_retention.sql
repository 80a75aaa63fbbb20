WITH purchases AS (
    SELECT
        customer_unique_id AS person,
        order_purchase_timestamp AS bought,
        min(bought) OVER (PARTITION BY person) AS first_bought,
        strftime(first_bought, '%Y-%m') AS cohort_month
    FROM first_headers JOIN first_customers USING (customer_id)
    WHERE person IS NOT NULL AND bought IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', first_bought, bought)::INT AS months_since,
    count(DISTINCT person) AS active_persons,
    cohort_size,
    active_persons / cohort_size AS retention
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM purchases GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
