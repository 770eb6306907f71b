SELECT table_name, column_name, count(in_row) AS row_count,
       count(in_row) - count(value) AS null_count,
       count(value) - count(present(value)) AS token_count,
       count(DISTINCT present(value)) AS distinct_count,
       max(length(present(value)))::INTEGER AS max_length
FROM cells GROUP BY table_name, column_name
