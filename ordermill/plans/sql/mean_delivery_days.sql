SELECT avg(avg_delivery_days) AS mean_delivery_days FROM delivery_by_month
