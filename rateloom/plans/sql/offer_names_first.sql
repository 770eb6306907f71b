SELECT procedure_name, tin_id, rate_id, file_id, billing_code
FROM offers LEFT JOIN procedure_names USING (billing_code)
