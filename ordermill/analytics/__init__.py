"""Business reports on orders, revenue, products, customers, sellers, geography and reviews."""
