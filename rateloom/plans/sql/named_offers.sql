SELECT tin_id, rate_id, file_id, procedure_name FROM offers JOIN procedure_names USING (billing_code)
