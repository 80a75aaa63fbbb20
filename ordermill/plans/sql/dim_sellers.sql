SELECT * FROM first_sellers
