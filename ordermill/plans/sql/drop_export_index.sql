SELECT * EXCLUDE (index) FROM customers
