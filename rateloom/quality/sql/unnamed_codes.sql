WITH unnamed AS (
    SELECT billing_code, count(*) AS offer_count, count(DISTINCT tin_id) AS tin_count
    FROM offers ANTI JOIN procedure_names USING (billing_code)
    WHERE billing_code IS NOT NULL GROUP BY billing_code
)
SELECT u.*,
       if(u.billing_code IN (SELECT billing_code FROM lookup_entries), 'blank_name', 'not_listed')
           AS reason,
       n.billing_code AS suggested_code, n.procedure_name AS suggested_name
FROM unnamed u
LEFT JOIN procedure_names n
    ON ltrim(trim(ascii_upper(u.billing_code), ' '), '0')
     = ltrim(trim(ascii_upper(n.billing_code), ' '), '0')
QUALIFY row_number() OVER (PARTITION BY u.billing_code ORDER BY n.billing_code) = 1
