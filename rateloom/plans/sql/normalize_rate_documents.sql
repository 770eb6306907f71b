WITH contents AS (
    SELECT (filename, url, reporting_entity_name, reporting_entity_type, plan_name, plan_id_type,
            plan_id, plan_market_type, last_updated_on, version) AS file,
           (billing_code_type_version, billing_code, billing_code_type) AS code,
           (tin_type, tin_value) AS tin,
           (billing_class, negotiated_type, service_code, expiration_date, additional_information,
            billing_code_modifier) AS terms,
           negotiated_rate, unnest(npis) AS npi
    FROM quotes
)
UNPIVOT (
    SELECT count(DISTINCT file) AS file, count(DISTINCT code) AS code, count(DISTINCT tin) AS tin,
           count(DISTINCT terms) AS rate_metadata,
           count(DISTINCT (code, terms, negotiated_rate)) AS rate,
           count(DISTINCT (npi, tin)) AS npi_tin,
           count(DISTINCT (tin, code, terms, negotiated_rate, file)) AS tin_rate_file
    FROM contents
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
