WITH addresses(city, state) AS (
    SELECT customer_city, customer_state FROM customers
    UNION ALL SELECT seller_city, seller_state FROM sellers
    UNION ALL SELECT geo_city, geo_state FROM geoloc
)
SELECT
    state,
    trim(regexp_replace(lower(strip_accents(city)), '[[:space:]]+', ' ', 'g'), ' ') AS city_key,
    first(city ORDER BY uses DESC, city) AS preferred_city,
    count(*) AS spellings,
    sum(uses)::BIGINT AS row_count
FROM (SELECT city, state, count(*) AS uses FROM addresses GROUP BY ALL)
WHERE city_key != ''
GROUP BY ALL
