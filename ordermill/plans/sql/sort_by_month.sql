SELECT year_month, count(*) AS header_rows FROM parsed_headers GROUP BY ALL ORDER BY year_month
