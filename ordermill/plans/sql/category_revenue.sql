SELECT product_category, revenue::DOUBLE AS revenue FROM revenue_by_category
