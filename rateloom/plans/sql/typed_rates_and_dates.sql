SELECT 'rates' AS table_name, line_no, negotiated_rate, NULL::DATE AS expiration_date, reason
FROM checked_rates
UNION ALL SELECT 'rate_metadata', line_no, NULL, expiration_date, reason FROM checked_terms
