WITH systems AS (
    SELECT billing_code, ascii_upper(billing_code_type) AS code_system, count(*) AS offer_count,
           min(negotiated_rate) AS min_rate, max(negotiated_rate) AS max_rate
    FROM offers WHERE billing_code IS NOT NULL AND billing_code_type IS NOT NULL GROUP BY ALL
)
SELECT s.*, count(*) OVER (PARTITION BY billing_code) AS system_count, procedure_name
FROM systems s LEFT JOIN procedure_names USING (billing_code) QUALIFY system_count > 1
