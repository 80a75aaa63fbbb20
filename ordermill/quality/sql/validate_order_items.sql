SELECT * FROM (
    SELECT index AS source_index, order_id, concat_ws(
        ',',
        if(order_id IN (SELECT order_id FROM order_headers), NULL, 'no_order'),
        if(product_id IN (SELECT product_id FROM products), NULL, 'no_product'),
        if(seller_id IN (SELECT seller_id FROM sellers), NULL, 'no_seller'),
        if(price >= 0, NULL, 'bad_price'),
        if(freight_value >= 0, NULL, 'bad_freight'),
        if(shipping_limit_date IN (SELECT text FROM valid_times), NULL, 'bad_date'),
        if(index = min(index) OVER copies, NULL, 'repeated')
    ) AS reasons
    FROM order_items
    WINDOW copies AS (
        PARTITION BY
            order_id, item_number, product_id, seller_id, shipping_limit_date, price, freight_value
    )
) WHERE reasons != ''
