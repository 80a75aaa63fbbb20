SELECT
    index AS source_index,
    order_id,
    price::DOUBLE AS price,
    freight_value::DOUBLE AS freight_value,
    item_total::DOUBLE AS amount
FROM parsed_items
