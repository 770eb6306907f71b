WITH lowest AS (
    SELECT payer, plan_id, state, city, billing_code_type, billing_code, billing_class,
           procedure_name, npi, facility_name, min(rate) AS rate
    FROM current_base_offers JOIN procedure_names USING (billing_code)
    JOIN tin_npis USING (tin_id) JOIN located_records USING (npi)
    GROUP BY ALL
)
SELECT payer, plan_id, state, city, billing_code_type, billing_code, billing_class,
       (row_number() OVER (ranking ORDER BY rate, npi))::INTEGER AS price_rank,
       procedure_name, npi, facility_name, rate, count(*) OVER ranking AS provider_count
FROM lowest
WINDOW ranking AS (
    PARTITION BY payer, plan_id, state, city, billing_code_type, billing_code, billing_class)
QUALIFY price_rank <= 5
