WITH
written AS (
    SELECT 'rates' AS table_name, line_no, negotiated_rate AS amount, NULL AS day FROM rates
    UNION ALL SELECT 'rate_metadata', line_no, NULL, expiration_date FROM rate_metadata
    UNION ALL SELECT 'plan_files', line_no, NULL, last_updated_on FROM plan_files
),
repaired AS (
    SELECT table_name, line_no, id, as_number(digits) AS repaired_rate,
           CASE WHEN year(parsed) > 0 THEN parsed::DATE END AS repaired_date
    FROM (
        SELECT *,
               CASE WHEN id IS NOT NULL AND regexp_full_match(
                   amount, '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?')
               THEN translate(amount, '$,', '') END AS digits,
               CASE WHEN id IS NOT NULL AND regexp_full_match(
                   day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
               THEN try_strptime(day, ['%m/%d/%Y', '%Y-%m-%d']) END AS parsed
        FROM keyed_rows LEFT JOIN written USING (table_name, line_no) WHERE reason IS NOT NULL
    )
),
outcomes AS (
    SELECT *, repaired_rate IS NOT NULL OR repaired_date IS NOT NULL AS repairable,
           CASE WHEN NOT repairable THEN 'unrepairable'
                WHEN (table_name, id) IN (SELECT (table_name, id) FROM keyed_rows WHERE reason IS NULL)
                     OR line_no > min(if(repairable, line_no, NULL)) OVER (PARTITION BY table_name, id)
                THEN 'redundant' ELSE 'restored' END AS outcome
    FROM repaired
),
restored AS (SELECT table_name, line_no, id FROM outcomes WHERE outcome = 'restored'),
later_rates AS (
    SELECT id AS rate_id, code_id, rate_metadata_id FROM loaded_rates
    UNION ALL
    SELECT id, code_id, rate_metadata_id FROM checked_rates
    WHERE line_no IN (SELECT line_no FROM restored WHERE table_name = 'rates')
),
uses AS (
    SELECT unnest(['rates', 'rate_metadata', 'plan_files']) AS table_name,
           unnest([rate_id, rate_metadata_id, file_id]) AS id
    FROM (SELECT DISTINCT * FROM links) JOIN later_rates USING (rate_id)
    WHERE tin_id IN (SELECT id FROM loaded_tins) AND code_id IN (SELECT id FROM loaded_codes)
      AND rate_metadata_id IN (
          SELECT id FROM loaded_terms UNION SELECT id FROM restored WHERE table_name = 'rate_metadata')
      AND file_id IN (
          SELECT id FROM loaded_files UNION SELECT id FROM restored WHERE table_name = 'plan_files')
)
SELECT table_name, line_no, outcome, repaired_rate, repaired_date,
       if(outcome = 'restored', coalesce(n, 0), 0) AS offers_gained
FROM outcomes LEFT JOIN (SELECT *, count(*) AS n FROM uses GROUP BY ALL) USING (table_name, id)
