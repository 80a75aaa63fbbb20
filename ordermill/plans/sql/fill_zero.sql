SELECT
    index AS source_index,
    order_id,
    coalesce(price, 0)::DOUBLE AS price,
    coalesce(freight_value, 0)::DOUBLE AS freight_value
FROM order_items
