WITH centred AS (
    SELECT
        customer_state,
        freight_value::DOUBLE AS freight,
        product_weight_g / 1000 AS kg,
        km,
        freight - avg(freight) OVER destination AS y,
        kg - avg(kg) OVER destination AS u,
        km - avg(km) OVER destination AS v
    FROM routed_items JOIN first_products USING (product_id)
    WHERE customer_state IS NOT NULL AND km IS NOT NULL AND freight > 0 AND kg > 0 AND isfinite(kg)
    WINDOW destination AS (PARTITION BY customer_state)
), slopes AS (
    SELECT
        customer_state,
        if(
            min(kg) < max(kg) AND min(km) < max(km) AND corr(u, v) ^ 2 < 1 - 1e-12,
            sum(u * u) * sum(v * v) - sum(u * v) ^ 2,
            NULL
        ) AS determinant,
        (sum(v * v) * sum(u * y) - sum(u * v) * sum(v * y)) / determinant AS per_kg,
        (sum(u * u) * sum(v * y) - sum(u * v) * sum(u * y)) / determinant AS per_km
    FROM centred GROUP BY customer_state HAVING count(*) >= 30
)
SELECT
    customer_state,
    count(*) AS item_rows,
    avg(freight - per_kg * kg - per_km * km) AS base_fee,
    per_kg,
    per_km,
    sqrt(avg((y - per_kg * u - per_km * v) ^ 2)) AS rmse
FROM centred JOIN slopes USING (customer_state)
GROUP BY ALL
