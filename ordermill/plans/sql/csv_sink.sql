SELECT nullif(COLUMNS(*), '') FROM first_customers
