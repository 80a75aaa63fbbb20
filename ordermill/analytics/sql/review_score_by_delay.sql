SELECT
    (sign(o.days_late) * least(abs(o.days_late), 15))::INT AS days_late,
    count(*) AS review_rows,
    avg(review_score) AS avg_review_score,
    avg((review_score <= 2)::INT) AS low_share
FROM order_reviews JOIN first_headers o USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY ALL
