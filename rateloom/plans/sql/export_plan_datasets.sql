SELECT reporting_entity_name AS payer, plan_id,
       date_trunc('month', last_updated_on)::DATE AS month, count(*) AS row_count,
       count(DISTINCT npi) AS provider_count, count(DISTINCT billing_code) AS code_count
FROM final_prices GROUP BY ALL
