SELECT count(*) AS input_rows, 81 AS input_columns,
       (SELECT count(*) FROM procedure_lookup) AS lookup_rows, 3 AS lookup_columns,
       count(*) - count(procedure_name) AS removed_unnamed,
       count(procedure_name) FILTER (billing_code_modifier IS NOT NULL) AS removed_modifier,
       (SELECT count(*) FROM final_prices) AS output_rows,
       (SELECT count(*) - count(DISTINCT f) FROM final_prices f) AS repeated_rows
FROM enriched_prices LEFT JOIN procedure_names USING (billing_code)
