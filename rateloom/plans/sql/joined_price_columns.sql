SELECT tin_type, tin_value, billing_class, negotiated_type, service_code, billing_code_modifier,
       negotiated_rate, npi, reporting_entity_name, reporting_entity_type, plan_name, plan_id_type,
       plan_id, plan_market_type, last_updated_on, version, url, billing_code
FROM offers JOIN written_npis USING (tin_id)
