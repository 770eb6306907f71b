SELECT DISTINCT
       filename, reporting_entity_name, reporting_entity_type, plan_name, plan_id_type, plan_id,
       plan_market_type, last_updated_on, version, url, tin_type, tin_value,
       billing_code_type_version, billing_code, billing_code_type, billing_class, negotiated_type,
       service_code, expiration_date, additional_information, billing_code_modifier, negotiated_rate
FROM quotes WHERE len(npis) > 0
