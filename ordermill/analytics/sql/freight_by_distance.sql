SELECT
    (floor(km / 250) * 250)::INT AS band_km,
    count(*) AS item_rows,
    avg(km) AS avg_km,
    avg(freight_value)::DOUBLE AS avg_freight,
    avg(plausible_days) AS avg_delivery_days
FROM routed_items GROUP BY ALL
