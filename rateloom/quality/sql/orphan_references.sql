WITH foreign_keys(table_name, column_name, target) AS (
    VALUES ('tin_rate_file', 'tin_id', 'tins'), ('tin_rate_file', 'rate_id', 'rates'),
           ('tin_rate_file', 'file_id', 'plan_files'), ('rates', 'code_id', 'billing_codes'),
           ('rates', 'rate_metadata_id', 'rate_metadata'), ('npi_tin', 'tin_id', 'tins')
),
uses AS (
    SELECT table_name, column_name, present(value) AS id FROM cells
    WHERE in_row AND table_name IN ('tin_rate_file', 'npi_tin') AND column_name <> 'npi'
    UNION ALL SELECT 'rates', 'code_id', code_id FROM loaded_rates
    UNION ALL SELECT 'rates', 'rate_metadata_id', rate_metadata_id FROM loaded_rates
),
targets AS (
    SELECT DISTINCT f.table_name, column_name, id
    FROM foreign_keys f JOIN keyed_rows k ON k.table_name = target AND reason IS NULL
)
SELECT table_name, column_name, count(u.table_name) AS row_count,
       count(u.table_name) - count(u.id) AS missing_rows,
       count(u.id) FILTER (t.id IS NULL) AS orphan_rows,
       count(DISTINCT u.id) FILTER (t.id IS NULL) AS orphan_ids,
       count(t.id) FILTER (u.id IS NULL) AS unused_targets
FROM uses u FULL JOIN targets t USING (table_name, column_name, id)
RIGHT JOIN foreign_keys USING (table_name, column_name)
GROUP BY table_name, column_name
