SELECT table_name, sum(missing_values)::BIGINT AS missing_values FROM source_columns GROUP BY ALL
