SELECT table_name, column_name, column_position, row_count, null_count FROM result_columns
