-- The domain's terms as DuckDB common table expressions, shared by every cross-check statement.

-- Rows of the five keyed tables, typed, with the reason for which a load refuses them.
checked_codes AS (
    SELECT line_no, present(id) AS id,
           present(billing_code_type_version) AS billing_code_type_version,
           present(billing_code) AS billing_code, present(billing_code_type) AS billing_code_type,
           CASE WHEN present(t.id) IS NULL THEN 'missing_id' END AS reason
    FROM billing_codes t
),
checked_tins AS (
    SELECT line_no, present(id) AS id, present(tin_type) AS tin_type,
           present(tin_value) AS tin_value,
           CASE WHEN present(t.id) IS NULL THEN 'missing_id' END AS reason
    FROM tins t
),
checked_rates AS (
    SELECT line_no, present(id) AS id, present(code_id) AS code_id,
           present(rate_metadata_id) AS rate_metadata_id,
           as_number(negotiated_rate) AS negotiated_rate,
           CASE WHEN present(t.id) IS NULL THEN 'missing_id'
                WHEN present(t.negotiated_rate) IS NOT NULL
                     AND as_number(t.negotiated_rate) IS NULL THEN 'malformed_rate' END AS reason
    FROM rates t
),
checked_terms AS (
    SELECT line_no, present(id) AS id, present(billing_class) AS billing_class,
           present(negotiated_type) AS negotiated_type, present(service_code) AS service_code,
           as_day(expiration_date) AS expiration_date,
           present(additional_information) AS additional_information,
           present(billing_code_modifier) AS billing_code_modifier,
           CASE WHEN present(t.id) IS NULL THEN 'missing_id'
                WHEN present(t.expiration_date) IS NOT NULL
                     AND as_day(t.expiration_date) IS NULL THEN 'malformed_date' END AS reason
    FROM rate_metadata t
),
checked_files AS (
    SELECT line_no, present(id) AS id, present(filename) AS filename,
           present(reporting_entity_name) AS reporting_entity_name,
           present(reporting_entity_type) AS reporting_entity_type,
           present(plan_name) AS plan_name, present(plan_id_type) AS plan_id_type,
           present(plan_id) AS plan_id, present(plan_market_type) AS plan_market_type,
           as_day(last_updated_on) AS last_updated_on, present(version) AS version,
           present(url) AS url,
           CASE WHEN present(t.id) IS NULL THEN 'missing_id'
                WHEN present(t.last_updated_on) IS NOT NULL
                     AND as_day(t.last_updated_on) IS NULL THEN 'malformed_date' END AS reason
    FROM plan_files t
),

loaded_codes AS (
    SELECT * EXCLUDE (line_no, reason) FROM checked_codes WHERE reason IS NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
),
loaded_tins AS (
    SELECT * EXCLUDE (line_no, reason) FROM checked_tins WHERE reason IS NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
),
loaded_rates AS (
    SELECT * EXCLUDE (line_no, reason) FROM checked_rates WHERE reason IS NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
),
loaded_terms AS (
    SELECT * EXCLUDE (line_no, reason) FROM checked_terms WHERE reason IS NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
),
loaded_files AS (
    SELECT * EXCLUDE (line_no, reason), reporting_entity_name AS payer,
           date_trunc('month', last_updated_on)::DATE AS month
    FROM checked_files WHERE reason IS NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
),

-- All input tables in one shape: by row, by table and by cell.
keyed_rows AS (
    SELECT * EXCLUDE (whole), json_merge_patch(whole, '{"line_no": null}')::VARCHAR AS fields
    FROM (
        SELECT 'billing_codes' AS table_name, line_no, id, reason, to_json(t) AS whole
        FROM checked_codes t
        UNION ALL SELECT 'tins', line_no, id, reason, to_json(t) FROM checked_tins t
        UNION ALL SELECT 'rates', line_no, id, reason, to_json(t) FROM checked_rates t
        UNION ALL SELECT 'rate_metadata', line_no, id, reason, to_json(t) FROM checked_terms t
        UNION ALL SELECT 'plan_files', line_no, id, reason, to_json(t) FROM checked_files t
    )
),
bundle_sizes(table_name, filename, rows_read, distinct_rows, loaded_rows) AS (
    SELECT 'billing_codes', 'code.csv', count(*), count(DISTINCT [present(f) FOR f IN fields]),
           (SELECT count(*) FROM loaded_codes)
    FROM (SELECT [*COLUMNS(* EXCLUDE (line_no))] AS fields FROM billing_codes)
    UNION ALL
    SELECT 'tins', 'tin.csv', count(*), count(DISTINCT [present(f) FOR f IN fields]),
           (SELECT count(*) FROM loaded_tins)
    FROM (SELECT [*COLUMNS(* EXCLUDE (line_no))] AS fields FROM tins)
    UNION ALL
    SELECT 'rates', 'rate.csv', count(*), count(DISTINCT [present(f) FOR f IN fields]),
           (SELECT count(*) FROM loaded_rates)
    FROM (SELECT [*COLUMNS(* EXCLUDE (line_no))] AS fields FROM rates)
    UNION ALL
    SELECT 'rate_metadata', 'rate_metadata.csv', count(*), count(DISTINCT [present(f) FOR f IN fields]),
           (SELECT count(*) FROM loaded_terms)
    FROM (SELECT [*COLUMNS(* EXCLUDE (line_no))] AS fields FROM rate_metadata)
    UNION ALL
    SELECT 'plan_files', 'file.csv', count(*), count(DISTINCT [present(f) FOR f IN fields]),
           (SELECT count(*) FROM loaded_files)
    FROM (SELECT [*COLUMNS(* EXCLUDE (line_no))] AS fields FROM plan_files)
    UNION ALL
    SELECT 'npi_tin', 'npi_tin.csv', count(*), count(DISTINCT [present(f) FOR f IN fields]),
           count(*)
    FROM (SELECT [*COLUMNS(*)] AS fields FROM npi_tin)
    UNION ALL
    SELECT 'tin_rate_file', 'tin_rate_file.csv', count(*), count(DISTINCT [present(f) FOR f IN fields]),
           count(*)
    FROM (SELECT [*COLUMNS(*)] AS fields FROM tin_rate_file)
),
filled_cells(table_name, column_name, value) AS (
    SELECT 'billing_codes', column_name, value FROM billing_codes
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'tins', column_name, value FROM tins
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'rates', column_name, value FROM rates
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'rate_metadata', column_name, value FROM rate_metadata
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'plan_files', column_name, value FROM plan_files
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'npi_tin', column_name, value FROM npi_tin
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'tin_rate_file', column_name, value FROM tin_rate_file
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'facilities', column_name, value FROM facilities
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'procedure_lookup', column_name, value FROM procedure_lookup
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
),
cells AS (
    SELECT table_name, column_name, value, in_row
    FROM information_schema.columns
    LEFT JOIN (SELECT *, true AS in_row FROM filled_cells) USING (table_name, column_name)
    WHERE column_name <> 'line_no' AND table_name IN (
        'billing_codes', 'tins', 'rates', 'rate_metadata', 'plan_files', 'npi_tin', 'tin_rate_file',
        'facilities', 'procedure_lookup')
),

-- Publications, links and offers.
dated_plan_files AS (
    SELECT * FROM loaded_files
    WHERE payer IS NOT NULL AND plan_id IS NOT NULL AND month IS NOT NULL
),
current_files AS (
    SELECT * FROM dated_plan_files
    QUALIFY last_updated_on = max(last_updated_on) OVER (PARTITION BY payer, plan_id)
),
published_months AS (
    SELECT *, lag(month) OVER months AS previous_month, lead(month) OVER months AS next_month
    FROM (SELECT DISTINCT payer, plan_id, month FROM dated_plan_files)
    WINDOW months AS (PARTITION BY payer, plan_id ORDER BY month)
),

links AS (
    SELECT present(tin_id) AS tin_id, present(rate_id) AS rate_id, present(file_id) AS file_id
    FROM tin_rate_file
),
written_npis AS (SELECT DISTINCT present(npi) AS npi, present(tin_id) AS tin_id FROM npi_tin),
tin_npis AS (
    SELECT DISTINCT tin_id, as_npi(w.npi) AS npi FROM written_npis w
    WHERE tin_id IS NOT NULL AND as_npi(w.npi) IS NOT NULL
),

offers AS (
    SELECT l.*, t.* EXCLUDE (id), r.* EXCLUDE (id), c.* EXCLUDE (id), m.* EXCLUDE (id),
           f.* EXCLUDE (id)
    FROM (SELECT DISTINCT * FROM links) l
    JOIN loaded_tins t ON t.id = l.tin_id
    JOIN loaded_files f ON f.id = l.file_id
    JOIN loaded_rates r ON r.id = l.rate_id
    JOIN loaded_codes c ON c.id = r.code_id
    JOIN loaded_terms m ON m.id = r.rate_metadata_id
),
dollar_offers AS (
    SELECT *, negotiated_rate AS rate FROM offers
    WHERE negotiated_rate > 0 AND negotiated_type IN ('negotiated', 'fee schedule', 'derived')
      AND payer IS NOT NULL AND last_updated_on IS NOT NULL AND billing_code_type IS NOT NULL
      AND billing_code IS NOT NULL AND billing_class IS NOT NULL
),
base_offers AS (SELECT * FROM dollar_offers WHERE billing_code_modifier IS NULL),
current_offers AS (SELECT * FROM offers WHERE file_id IN (SELECT id FROM current_files)),
current_base_offers AS (SELECT * FROM base_offers WHERE file_id IN (SELECT id FROM current_files)),
series_values AS (
    SELECT payer, plan_id, tin_id, billing_code_type, billing_code, billing_class, month,
           min(rate) AS rate
    FROM base_offers WHERE plan_id IS NOT NULL GROUP BY ALL
),
schedule_lines AS (
    SELECT DISTINCT payer, tin_id, billing_code_type, billing_code, billing_class, rate
    FROM current_base_offers
),
tin_prices AS (
    SELECT payer, tin_id, billing_code_type, billing_code, billing_class,
           median(rate::DOUBLE) AS price
    FROM schedule_lines GROUP BY ALL
),
npi_rates AS (
    SELECT npi, payer, billing_code_type, billing_code, billing_class, min(rate) AS rate
    FROM current_base_offers JOIN tin_npis USING (tin_id) GROUP BY ALL
),
affiliations AS (
    SELECT * FROM tin_npis
    WHERE npi BETWEEN 1000000000 AND 9999999999 AND tin_id IN (SELECT id FROM loaded_tins)
),

-- The provider registry, the procedure lookup and the two lists of interest.
registry_rows AS (
    SELECT line_no,
           CASE WHEN COLUMNS(* EXCLUDE (line_no)) NOT IN missing_tokens()
                THEN COLUMNS(* EXCLUDE (line_no)) END AS "\0"
    FROM facilities
),
records AS (
    SELECT * REPLACE (as_npi(r.npi) AS npi),
           [*COLUMNS('^healthcare_provider_taxonomy_code_')] AS taxonomy_codes
    FROM registry_rows r WHERE as_npi(r.npi) IS NOT NULL
),
current_records AS (
    SELECT *, left(healthcare_provider_taxonomy_code_1, 3) AS specialty FROM records
    QUALIFY row_number() OVER (
        PARTITION BY npi ORDER BY as_day(last_update_date) DESC NULLS LAST, line_no DESC) = 1
),
located_records AS (SELECT * FROM current_records WHERE state IS NOT NULL AND city IS NOT NULL),
tin_specialties AS (
    SELECT tin_id, specialty FROM tin_npis JOIN current_records USING (npi)
    WHERE specialty IS NOT NULL GROUP BY tin_id, specialty
    QUALIFY row_number() OVER (PARTITION BY tin_id ORDER BY count(*) DESC, specialty) = 1
),
lookup_entries AS (
    SELECT billing_code, present(plain_language_description) AS procedure_name
    FROM procedure_lookup WHERE present(billing_code) IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY billing_code)
),
procedure_names AS (SELECT * FROM lookup_entries WHERE procedure_name IS NOT NULL),
listed_codes AS (
    SELECT DISTINCT present(billing_code_type) AS listed_type, billing_code AS listed_code
    FROM code_list WHERE present(billing_code) IS NOT NULL
),
listed_npis AS (
    SELECT DISTINCT as_npi(l.npi) AS npi FROM npi_list l WHERE as_npi(l.npi) IS NOT NULL
),

-- Rate documents, flattened level by level.
parsed_documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN
        json_transform(body, '{
            "reporting_entity_name": "VARCHAR", "reporting_entity_type": "VARCHAR",
            "plan_name": "VARCHAR", "plan_id_type": "VARCHAR", "plan_id": "VARCHAR",
            "plan_market_type": "VARCHAR", "last_updated_on": "VARCHAR", "version": "VARCHAR",
            "provider_references": [{"provider_group_id": "VARCHAR", "provider_groups": [
                {"npi": ["VARCHAR"], "tin": {"type": "VARCHAR", "value": "VARCHAR"}}]}],
            "in_network": [{
                "billing_code_type_version": "VARCHAR", "billing_code": "VARCHAR",
                "billing_code_type": "VARCHAR",
                "negotiated_rates": [{
                    "provider_groups": [
                        {"npi": ["VARCHAR"], "tin": {"type": "VARCHAR", "value": "VARCHAR"}}],
                    "provider_references": ["VARCHAR"],
                    "negotiated_prices": [{
                        "negotiated_rate": "VARCHAR", "billing_class": "VARCHAR",
                        "negotiated_type": "VARCHAR", "expiration_date": "VARCHAR",
                        "additional_information": "VARCHAR", "service_code": ["VARCHAR"],
                        "billing_code_modifier": ["VARCHAR"]}]}]}]}') END END AS doc
    FROM rate_documents
),
document_headers AS (
    SELECT doc_id, fetched_at, present(filename) AS filename,
           present(doc.reporting_entity_name) AS reporting_entity_name,
           present(doc.reporting_entity_type) AS reporting_entity_type,
           present(doc.plan_name) AS plan_name, present(doc.plan_id_type) AS plan_id_type,
           present(doc.plan_id) AS plan_id, present(doc.plan_market_type) AS plan_market_type,
           as_day(doc.last_updated_on) AS last_updated_on, present(doc.version) AS version,
           present(url) AS url, present(doc.reporting_entity_name) AS payer
    FROM parsed_documents WHERE doc IS NOT NULL
),
document_definitions AS (
    SELECT doc_id, present(d.provider_group_id) AS group_id, d.provider_groups AS provider_groups
    FROM (SELECT doc_id, unnest(doc.provider_references) AS d FROM parsed_documents)
),
document_items AS (
    SELECT doc_id, item_no, present(item.billing_code_type_version) AS billing_code_type_version,
           present(item.billing_code) AS billing_code,
           present(item.billing_code_type) AS billing_code_type, item.negotiated_rates AS entries
    FROM (SELECT doc_id, unnest(doc.in_network) AS item,
                 generate_subscripts(doc.in_network, 1) AS item_no
          FROM parsed_documents)
    WHERE item IS NOT NULL
),
document_entries AS (SELECT * EXCLUDE (entries), unnest(entries) AS entry FROM document_items),
entry_groups AS (
    SELECT *, unnest(entry.provider_groups) AS grp FROM document_entries
    UNION ALL
    SELECT e.* EXCLUDE (group_id), unnest(d.provider_groups)
    FROM (SELECT *, unnest(entry.provider_references) AS group_id FROM document_entries) e
    JOIN document_definitions d USING (doc_id, group_id)
),
quotes AS (
    SELECT h.*, item_no, billing_code_type_version, billing_code, billing_code_type,
           present(grp.tin.type) AS tin_type, present(grp.tin.value) AS tin_value,
           [as_npi(n) FOR n IN grp.npi IF as_npi(n) IS NOT NULL] AS npis,
           as_number(price.negotiated_rate) AS negotiated_rate,
           present(price.billing_class) AS billing_class,
           present(price.negotiated_type) AS negotiated_type,
           as_day(price.expiration_date) AS expiration_date,
           present(price.additional_information) AS additional_information,
           as_json_list(price.service_code) AS service_code,
           as_json_list(price.billing_code_modifier) AS billing_code_modifier
    FROM (SELECT *, unnest(entry.negotiated_prices) AS price FROM entry_groups)
    JOIN document_headers h USING (doc_id)
    WHERE grp IS NOT NULL AND price IS NOT NULL
),
base_quotes AS (
    SELECT *, negotiated_rate AS rate FROM quotes
    WHERE negotiated_rate > 0 AND negotiated_type IN ('negotiated', 'fee schedule', 'derived')
      AND billing_code_modifier IS NULL AND payer IS NOT NULL AND last_updated_on IS NOT NULL
      AND billing_code_type IS NOT NULL AND billing_code IS NOT NULL AND billing_class IS NOT NULL
),

-- The price tables, from the bundle and from the documents.
sourced_prices AS (
    SELECT DISTINCT source, tin_type, tin_value, billing_class, negotiated_type, service_code,
           billing_code_modifier, negotiated_rate, npi, reporting_entity_name,
           reporting_entity_type, plan_name, plan_id_type, plan_id, plan_market_type,
           last_updated_on, version, url, billing_code
    FROM (
        SELECT 'bundle' AS source, * FROM offers JOIN written_npis USING (tin_id)
        UNION ALL BY NAME
        SELECT 'documents' AS source, * REPLACE (npi::VARCHAR AS npi)
        FROM (SELECT *, unnest(npis) AS npi FROM quotes)
        WHERE npi IN (SELECT npi FROM listed_npis)
          AND EXISTS (SELECT 1 FROM listed_codes WHERE listed_code = billing_code
                      AND (listed_type IS NULL OR listed_type = billing_code_type))
    )
),
sourced_enriched AS (
    SELECT p.* REPLACE (as_npi(p.npi) AS npi), r.npi AS facility_npi, r.* EXCLUDE (line_no, npi)
    FROM sourced_prices p LEFT JOIN records r ON r.npi = as_npi(p.npi)
    WHERE as_npi(p.npi) IS NOT NULL
),
sourced_final AS (
    SELECT source, procedure_name, tin_type, tin_value, billing_class, negotiated_type,
           service_code, negotiated_rate, npi, reporting_entity_name, reporting_entity_type,
           plan_name, plan_id_type, plan_id, plan_market_type, last_updated_on, version, url,
           billing_code, facility_npi, facility_name, address, city, state, postal_code, phone,
           last_update_date, other_provider_identifier_10, other_provider_identifier_type_code_10,
           other_provider_identifier_state_10, other_provider_identifier_issuer_10,
           coalesce(array_to_string(taxonomy_codes, ', '), '') AS combined_taxonomy_codes
    FROM sourced_enriched JOIN procedure_names USING (billing_code)
    WHERE billing_code_modifier IS NULL
),
combined_prices AS (SELECT * EXCLUDE (source) FROM sourced_prices WHERE source = 'bundle'),
enriched_prices AS (
    SELECT * EXCLUDE (source, taxonomy_codes) FROM sourced_enriched WHERE source = 'bundle'
),
final_prices AS (SELECT * EXCLUDE (source) FROM sourced_final WHERE source = 'bundle')
