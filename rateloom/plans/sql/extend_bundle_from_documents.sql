WITH
stored_lists AS (
    SELECT written, as_json_list(elements) AS plain FROM (
        SELECT written, CASE WHEN json_valid(written) THEN
                   CASE WHEN json_type(written) = 'ARRAY' AND len(
                       [t FOR t IN json_type(written, '$[*]') IF t <> 'VARCHAR']) = 0
                   THEN json_extract_string(written, '$[*]') END END AS elements
        FROM (SELECT DISTINCT unnest([service_code, billing_code_modifier]) AS written FROM loaded_terms)
    ) WHERE written IS NULL OR elements IS NOT NULL
),
known_terms AS (
    SELECT min(id) AS rate_metadata_id, json_array(billing_class, negotiated_type, places.plain,
           expiration_date, additional_information, modifiers.plain)::VARCHAR AS terms
    FROM loaded_terms
    JOIN stored_lists places ON places.written IS NOT DISTINCT FROM service_code
    JOIN stored_lists modifiers ON modifiers.written IS NOT DISTINCT FROM billing_code_modifier
    GROUP BY terms
),
known_codes AS (
    SELECT min(id) AS code_id,
           json_array(billing_code_type_version, billing_code, billing_code_type)::VARCHAR AS code
    FROM loaded_codes GROUP BY code
),
known_tins AS (
    SELECT min(id) AS tin_id, json_array(tin_type, tin_value, NULL)::VARCHAR AS tin
    FROM loaded_tins GROUP BY tin
),
known_files AS (
    SELECT min(id) AS file_id, json_array(filename, payer, reporting_entity_type, plan_name,
           plan_id_type, plan_id, plan_market_type, last_updated_on, version, url)::VARCHAR AS file
    FROM loaded_files GROUP BY file
),
known_rates AS (
    SELECT min(id) AS rate_id, code_id, rate_metadata_id, [negotiated_rate]::VARCHAR AS amount
    FROM loaded_rates GROUP BY ALL
),
quoted AS (
    SELECT url, billing_code, tin_value, negotiated_rate, npis, [negotiated_rate]::VARCHAR AS amount,
           json_array(billing_class, negotiated_type, service_code, expiration_date,
                      additional_information, billing_code_modifier)::VARCHAR AS terms,
           json_array(billing_code_type_version, billing_code, billing_code_type)::VARCHAR AS code,
           json_array(tin_type, tin_value,
                      if(tin_value IS NULL, list_sort(list_distinct(npis)), NULL))::VARCHAR AS tin,
           json_array(filename, payer, reporting_entity_type, plan_name, plan_id_type, plan_id,
                      plan_market_type, last_updated_on, version, url)::VARCHAR AS file
    FROM quotes WHERE len(npis) > 0
),
sizes AS (
    SELECT tin, count(*) AS npi_count FROM (
        SELECT tin, unnest(npis) FROM quoted
        UNION SELECT tin, npi FROM known_tins JOIN tin_npis USING (tin_id)
    ) GROUP BY tin
)
SELECT url, billing_code, tin_value, negotiated_rate, npi_count, file_id, tin_id, code_id,
       rate_metadata_id, rate_id
FROM (SELECT DISTINCT * EXCLUDE (npis) FROM quoted)
JOIN sizes USING (tin) LEFT JOIN known_tins USING (tin) LEFT JOIN known_files USING (file)
LEFT JOIN known_codes USING (code) LEFT JOIN known_terms USING (terms)
LEFT JOIN known_rates USING (code_id, rate_metadata_id, amount)
ANTI JOIN links USING (tin_id, rate_id, file_id)
