SELECT * FROM score_by_month ORDER BY year_month
