WITH uses AS (
    SELECT index, review_score,
        unnest(regexp_extract_all(lower(nfc_normalize(review_message)), '\pL{3,}')) AS term
    FROM order_reviews WHERE review_score BETWEEN 1 AND 5
)
SELECT
    term,
    count(*) AS review_rows,
    sum(times)::BIGINT AS occurrences,
    avg(review_score) AS avg_review_score,
    avg((review_score <= 2)::INT) AS low_share
FROM (SELECT *, count(*) AS times FROM uses GROUP BY ALL)
GROUP BY ALL HAVING review_rows >= 5
