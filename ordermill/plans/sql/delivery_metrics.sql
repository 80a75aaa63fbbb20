SELECT * FROM delivery_by_month ORDER BY year_month
