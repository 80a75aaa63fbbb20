-- Building blocks of the plain SQL statements, in DuckDB's dialect. A view may use earlier ones.

-- Every piece of time text in the exports that is a possible ISO date or time, with its value.
CREATE VIEW valid_times AS
SELECT text, regexp_replace(trim(text), '(:\d\d(\.\d+)?)(Z|[+-][\d:]+)$', '\1')::TIMESTAMP AS value
FROM (
    SELECT unnest([
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date
    ]) AS text
    FROM (FROM order_headers UNION ALL BY NAME FROM order_changes)
    UNION SELECT shipping_limit_date FROM order_items
    UNION SELECT unnest([review_creation_date, review_answer_timestamp]) FROM order_reviews
)
WHERE try_strptime(trim(text)[:10], '%Y-%m-%d') >= '0001-01-01' AND regexp_full_match(
    trim(text),
    '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?'
);

CREATE VIEW parsed_headers AS
SELECT
    h.* REPLACE (
        bought.value AS order_purchase_timestamp,
        shipped.value AS order_delivered_carrier_date,
        delivered.value AS order_delivered_customer_date,
        promised.value AS order_estimated_delivery_date
    ),
    coalesce(strftime(bought.value, '%Y-%m'), 'NaT') AS year_month,
    date_diff('microsecond', bought.value, delivered.value) / 86400e6 AS delivery_days,
    if(delivery_days BETWEEN 0 AND 365, delivery_days, NULL) AS plausible_days,
    delivered.value::DATE - promised.value::DATE AS days_late
FROM order_headers h
LEFT JOIN valid_times bought ON bought.text = h.order_purchase_timestamp
LEFT JOIN valid_times shipped ON shipped.text = h.order_delivered_carrier_date
LEFT JOIN valid_times delivered ON delivered.text = h.order_delivered_customer_date
LEFT JOIN valid_times promised ON promised.text = h.order_estimated_delivery_date;

CREATE VIEW parsed_items AS
SELECT
    i.* REPLACE (deadline.value AS shipping_limit_date),
    coalesce(price, 0) + coalesce(freight_value, 0) AS item_total
FROM order_items i
LEFT JOIN valid_times deadline ON deadline.text = i.shipping_limit_date;

CREATE VIEW parsed_reviews AS
SELECT r.* REPLACE (sent.value AS review_creation_date, answered.value AS review_answer_timestamp)
FROM order_reviews r
LEFT JOIN valid_times sent ON sent.text = r.review_creation_date
LEFT JOIN valid_times answered ON answered.text = r.review_answer_timestamp;

CREATE VIEW parsed_products AS
SELECT * REPLACE (
    if(isnan(product_weight_g), NULL, product_weight_g) AS product_weight_g,
    if(isnan(product_length_cm), NULL, product_length_cm) AS product_length_cm,
    if(isnan(product_height_cm), NULL, product_height_cm) AS product_height_cm,
    if(isnan(product_width_cm), NULL, product_width_cm) AS product_width_cm
)
FROM products;

CREATE VIEW parsed_geoloc AS
SELECT * REPLACE (
    if(isnan(geo_lat), NULL, geo_lat) AS geo_lat,
    if(isnan(geo_lng), NULL, geo_lng) AS geo_lng
)
FROM geoloc;

CREATE VIEW first_customers AS
SELECT * EXCLUDE (index) FROM customers QUALIFY index = min(index) OVER (PARTITION BY customer_id);

CREATE VIEW first_sellers AS
SELECT * EXCLUDE (index) FROM sellers QUALIFY index = min(index) OVER (PARTITION BY seller_id);

CREATE VIEW first_products AS
SELECT * EXCLUDE (index) FROM parsed_products
QUALIFY index = min(index) OVER (PARTITION BY product_id);

CREATE VIEW first_headers AS
SELECT * EXCLUDE (index) FROM parsed_headers WHERE order_id IS NOT NULL
QUALIFY index = min(index) OVER (PARTITION BY order_id);

CREATE VIEW translated_products AS
SELECT p.*, t.product_category_name_english
FROM first_products p
LEFT JOIN category_translation t
    ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name;

-- The fact, with each row's item index and delivery days as further columns.
CREATE VIEW fact_rows AS
SELECT
    i.*, h.* EXCLUDE (index, order_id, year_month, delivery_days, days_late),
    c.customer_city, c.customer_state, p.product_category_name, p.product_category_name_english,
    h.year_month
FROM parsed_items i
JOIN parsed_headers h ON i.order_id IS NOT DISTINCT FROM h.order_id
LEFT JOIN first_customers c ON h.customer_id IS NOT DISTINCT FROM c.customer_id
LEFT JOIN translated_products p ON i.product_id IS NOT DISTINCT FROM p.product_id;

CREATE VIEW fact_table AS
SELECT * EXCLUDE (index, plausible_days) FROM fact_rows;

CREATE VIEW revenue_by_month AS
SELECT year_month, sum(item_total) AS revenue FROM fact_rows GROUP BY ALL;

CREATE VIEW revenue_by_category AS
SELECT product_category_name_english AS product_category, sum(item_total) AS revenue
FROM fact_rows WHERE product_category IS NOT NULL GROUP BY ALL;

CREATE VIEW ten_best_categories AS
FROM revenue_by_category ORDER BY revenue DESC, product_category LIMIT 10;

CREATE VIEW delivery_by_month AS
SELECT year_month, avg(plausible_days) AS avg_delivery_days
FROM fact_rows WHERE plausible_days IS NOT NULL GROUP BY ALL;

CREATE VIEW score_by_month AS
SELECT coalesce(h.year_month, 'NaT') AS year_month, avg(review_score) AS avg_review_score
FROM order_reviews r LEFT JOIN parsed_headers h ON r.order_id IS NOT DISTINCT FROM h.order_id
GROUP BY ALL;

-- One row per column of the eight results.
CREATE VIEW result_columns AS
SELECT
    table_name, row_count, amount::DOUBLE AS amount,
    unnest(names) AS column_name,
    generate_subscripts(names, 1)::INT AS column_position,
    row_count - unnest(filled) AS null_count
FROM (
    SELECT *, json_keys(counts) AS names, (counts ->> '$.*')::BIGINT[] AS filled
    FROM (
        SELECT 'dim_customers', (SELECT count(*) FROM first_customers), NULL, to_json(n)
        FROM (SELECT count(COLUMNS(*)) FROM first_customers) n
        UNION ALL SELECT 'dim_sellers', (SELECT count(*) FROM first_sellers), NULL, to_json(n)
        FROM (SELECT count(COLUMNS(*)) FROM first_sellers) n
        UNION ALL
        SELECT 'dim_products', (SELECT count(*) FROM translated_products), NULL, to_json(n)
        FROM (SELECT count(COLUMNS(*)) FROM translated_products) n
        UNION ALL SELECT 'fact_order_items', year_month,
            (SELECT coalesce(sum(item_total), 0) FROM fact_table), to_json(n)
        FROM (SELECT count(COLUMNS(*)) FROM fact_table) n
        UNION ALL SELECT 'monthly_revenue', year_month,
            (SELECT coalesce(sum(revenue), 0) FROM revenue_by_month), to_json(n)
        FROM (SELECT count(COLUMNS(*)) FROM revenue_by_month) n
        UNION ALL SELECT 'top_categories', product_category,
            (SELECT coalesce(sum(revenue), 0) FROM ten_best_categories), to_json(n)
        FROM (SELECT count(COLUMNS(*)) FROM ten_best_categories) n
        UNION ALL SELECT 'delivery_metrics', year_month, NULL, to_json(n)
        FROM (SELECT count(COLUMNS(*)) FROM delivery_by_month) n
        UNION ALL SELECT 'reviews_monthly', year_month, NULL, to_json(n)
        FROM (SELECT count(COLUMNS(*)) FROM score_by_month) n
    ) AS measured(table_name, row_count, amount, counts)
);

CREATE VIEW result_summaries AS
SELECT
    table_name AS result_name, row_count,
    string_agg(column_name, ',' ORDER BY column_position) AS column_names,
    sum(null_count)::BIGINT AS missing_values, amount
FROM result_columns GROUP BY ALL;

-- One row per column of the nine exports, after parsing.
CREATE VIEW source_columns AS
SELECT * FROM (
    SELECT
        table_name,
        (counts ->> 'index')::BIGINT AS row_count,
        unnest(json_keys(counts)) AS column_name,
        generate_subscripts(json_keys(counts), 1) - 1 AS column_position,
        row_count - unnest((counts ->> '$.*')::BIGINT[]) AS missing_values
    FROM (
        SELECT 'customers', to_json(n) FROM (SELECT count(COLUMNS(*)) FROM customers) n
        UNION ALL SELECT 'order_headers', to_json(n)
        FROM (SELECT count(COLUMNS('^(index|order_|customer_)')) FROM parsed_headers) n
        UNION ALL SELECT 'geoloc', to_json(n) FROM (SELECT count(COLUMNS(*)) FROM parsed_geoloc) n
        UNION ALL SELECT 'products', to_json(n)
        FROM (SELECT count(COLUMNS(*)) FROM parsed_products) n
        UNION ALL SELECT 'sellers', to_json(n) FROM (SELECT count(COLUMNS(*)) FROM sellers) n
        UNION ALL SELECT 'category_translation', to_json(n)
        FROM (SELECT count(COLUMNS(*)) FROM category_translation) n
        UNION ALL SELECT 'order_items', to_json(n)
        FROM (SELECT count(COLUMNS(* EXCLUDE (item_total))) FROM parsed_items) n
        UNION ALL SELECT 'order_pymts', to_json(n)
        FROM (SELECT count(*) AS index, count(COLUMNS(*)) FROM order_pymts) n
        UNION ALL SELECT 'order_reviews', to_json(n)
        FROM (SELECT count(COLUMNS(*)) FROM parsed_reviews) n
    ) AS measured(table_name, counts)
) WHERE column_name != 'index';

CREATE VIEW latest_changes AS
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1;

CREATE VIEW zip_points AS
SELECT DISTINCT geo_zip_prefix AS zip_prefix, geo_lat AS lat, geo_lng AS lng
FROM geoloc
WHERE zip_prefix IS NOT NULL AND isfinite(lat + lng) AND abs(lat) <= 90 AND abs(lng) <= 180;

CREATE VIEW zip_places AS
SELECT zip_prefix, median(lat) AS lat, median(lng) AS lng FROM zip_points GROUP BY ALL;

-- Every item row with its seller's and its customer's state, and the distance between them.
CREATE VIEW routed_items AS
SELECT
    i.*, s.seller_state, c.customer_state, o.plausible_days, o.days_late,
    2 * 6371 * asin(sqrt(
        sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ^ 2
    )) AS km
FROM order_items i
LEFT JOIN first_sellers s USING (seller_id)
LEFT JOIN first_headers o USING (order_id)
LEFT JOIN first_customers c USING (customer_id)
LEFT JOIN zip_places a ON a.zip_prefix = s.seller_zip_prefix
LEFT JOIN zip_places b ON b.zip_prefix = c.customer_zip_prefix;
