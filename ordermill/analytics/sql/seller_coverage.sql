WITH homes AS (
    SELECT customer_zip_prefix, lat, lng, count(customer_id) AS customer_count
    FROM first_customers JOIN zip_places ON zip_prefix = customer_zip_prefix
    GROUP BY ALL HAVING customer_count > 0
), distances AS (
    SELECT customer_zip_prefix, customer_count, (
        SELECT list(2 * 6371 * asin(sqrt(
            sin(radians(h.lat - s.lat) / 2) ^ 2
            + cos(radians(h.lat)) * cos(radians(s.lat)) * sin(radians(h.lng - s.lng) / 2) ^ 2
        )))
        FROM first_sellers JOIN zip_places s ON zip_prefix = seller_zip_prefix
        WHERE seller_id IS NOT NULL
    ) AS to_sellers
    FROM homes h
)
SELECT
    customer_zip_prefix,
    customer_count,
    coalesce(len([km FOR km IN to_sellers IF km <= 100]), 0) AS sellers_within_100km,
    list_min(to_sellers) AS nearest_km
FROM distances
