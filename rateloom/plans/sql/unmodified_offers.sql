SELECT tin_id, rate_id, file_id, negotiated_rate FROM offers WHERE billing_code_modifier IS NULL
