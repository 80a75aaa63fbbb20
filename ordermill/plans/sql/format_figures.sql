SELECT
    year_month,
    format('{:,}', count(*)) AS item_rows,
    format('{:,.2f}', sum(item_total)::DOUBLE) AS revenue
FROM fact_rows GROUP BY ALL
