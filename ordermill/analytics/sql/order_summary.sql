SELECT
    order_id,
    order_status,
    year_month,
    coalesce(item_rows, 0) AS item_rows,
    coalesce(seller_count, 0) AS seller_count,
    coalesce(billed, 0)::DOUBLE AS billed,
    coalesce(payment_rows, 0) AS payment_rows,
    coalesce(paid, 0)::DOUBLE AS paid,
    coalesce(review_rows, 0) AS review_rows,
    latest_score
FROM first_headers
LEFT JOIN (
    SELECT order_id, count(*) item_rows, count(DISTINCT seller_id) seller_count,
        sum(item_total) billed
    FROM parsed_items GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) payment_rows, sum(payment_value) paid FROM order_pymts GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) review_rows,
        first(review_score ORDER BY review_answer_timestamp DESC NULLS LAST, index DESC)
            AS latest_score
    FROM parsed_reviews GROUP BY ALL
) USING (order_id)
