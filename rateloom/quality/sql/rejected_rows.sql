WITH given AS (
    SELECT 'rates' AS table_name, line_no, id AS given_id, 'negotiated_rate' AS field,
           negotiated_rate AS given_value FROM rates
    UNION ALL SELECT 'rate_metadata', line_no, id, 'expiration_date', expiration_date FROM rate_metadata
    UNION ALL SELECT 'plan_files', line_no, id, 'last_updated_on', last_updated_on FROM plan_files
    UNION ALL SELECT 'tins', line_no, id, NULL, NULL FROM tins
    UNION ALL SELECT 'billing_codes', line_no, id, NULL, NULL FROM billing_codes
)
SELECT table_name, line_no, reason, if(id IS NULL, 'id', field) AS column_name,
       if(id IS NULL, given_id, given_value) AS raw_value,
       bool_or(reason IS NULL) OVER (PARTITION BY table_name, id) AS id_recovered
FROM keyed_rows JOIN given USING (table_name, line_no)
QUALIFY reason IS NOT NULL
