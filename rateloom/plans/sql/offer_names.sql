SELECT tin_id, rate_id, file_id, billing_code, procedure_name
FROM offers LEFT JOIN procedure_names USING (billing_code)
