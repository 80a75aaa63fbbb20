CREATE VIEW returned_items AS
SELECT * EXCLUDE (index) REPLACE (
    price::DOUBLE AS price, freight_value::DOUBLE AS freight_value, item_total::DOUBLE AS item_total
)
FROM parsed_items;

CREATE VIEW returned_headers AS
SELECT * EXCLUDE (index, delivery_days, plausible_days, days_late) FROM parsed_headers;

CREATE VIEW returned_fact AS
SELECT * REPLACE (
    price::DOUBLE AS price, freight_value::DOUBLE AS freight_value, item_total::DOUBLE AS item_total
)
FROM fact_table;
