SELECT count(*) AS input_rows, count(*) - count(procedure_name) AS removed_unnamed,
       count(procedure_name) FILTER (billing_code_modifier IS NOT NULL) AS removed_modifier,
       (SELECT count(*) FROM final_prices) AS output_rows
FROM enriched_prices LEFT JOIN procedure_names USING (billing_code)
