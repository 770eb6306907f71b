SELECT table_name, id, count(*) AS row_count, count(DISTINCT fields) AS variant_count,
       min(line_no) AS loaded_line_no,
       min(line_no) FILTER (fields <> loaded) AS first_conflict_line_no
FROM (SELECT *, first(fields) OVER (PARTITION BY table_name, id ORDER BY line_no) AS loaded
      FROM keyed_rows WHERE reason IS NULL)
GROUP BY table_name, id HAVING variant_count > 1
