WITH services AS (
    SELECT npi, billing_code_type, billing_code, billing_class, procedure_name,
           count(DISTINCT (payer, plan_id)) AS plan_count, min(rate) AS min_rate,
           max(rate) AS max_rate
    FROM current_base_offers JOIN procedure_names USING (billing_code) JOIN tin_npis USING (tin_id)
    GROUP BY ALL
)
SELECT npi, facility_name,
       list(struct_pack(billing_code_type, billing_code, billing_class, procedure_name, plan_count,
                        min_rate, max_rate)
            ORDER BY billing_code_type, billing_code, billing_class) AS procedures
FROM services LEFT JOIN current_records USING (npi) GROUP BY npi, facility_name
