SELECT year_month, revenue::DOUBLE AS revenue FROM revenue_by_month ORDER BY year_month
