WITH distinct_links AS (SELECT DISTINCT * FROM links),
with_rate AS (SELECT * FROM distinct_links JOIN loaded_rates ON id = rate_id),
with_tin AS (SELECT * FROM with_rate WHERE tin_id IN (SELECT id FROM loaded_tins)),
with_code AS (SELECT * FROM with_tin WHERE code_id IN (SELECT id FROM loaded_codes)),
with_file AS (SELECT * FROM with_code WHERE file_id IN (SELECT id FROM loaded_files))
SELECT 1 AS step_no, 'links' AS step, count(*) AS row_count FROM links
UNION ALL SELECT 2, 'distinct_links', count(*) FROM distinct_links
UNION ALL SELECT 3, 'with_rate', count(*) FROM with_rate
UNION ALL SELECT 4, 'with_tin', count(*) FROM with_tin
UNION ALL SELECT 5, 'with_code', count(*) FROM with_code
UNION ALL SELECT 6, 'with_file', count(*) FROM with_file
UNION ALL SELECT 7, 'with_terms', count(*) FROM offers
UNION ALL SELECT 8, 'with_npi', count(*) FROM offers JOIN written_npis USING (tin_id)
UNION ALL SELECT 9, 'prices', count(*) FROM combined_prices
