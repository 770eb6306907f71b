SELECT table_name, max(row_count) AS input_rows, count(*)::INTEGER AS input_columns
FROM (SELECT table_name, column_name, count(in_row) AS row_count FROM cells GROUP BY ALL)
GROUP BY ALL
