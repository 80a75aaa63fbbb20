SELECT coalesce(sum(revenue), 0)::DOUBLE AS total_revenue FROM revenue_by_month
