WITH pairs AS (SELECT * FROM tin_npis WHERE npi IN (SELECT npi FROM listed_npis)),
kept AS (
    SELECT * FROM offers
    WHERE tin_id IN (SELECT tin_id FROM pairs)
      AND EXISTS (SELECT 1 FROM listed_codes WHERE listed_code = billing_code
                  AND (listed_type IS NULL OR listed_type = billing_code_type))
)
SELECT table_name, rows_read, CASE table_name
    WHEN 'tin_rate_file' THEN (SELECT count(*) FROM kept)
    WHEN 'rates' THEN (SELECT count(DISTINCT rate_id) FROM kept)
    WHEN 'tins' THEN (SELECT count(DISTINCT tin_id) FROM kept)
    WHEN 'billing_codes' THEN (SELECT count(DISTINCT code_id) FROM kept)
    WHEN 'rate_metadata' THEN (SELECT count(DISTINCT rate_metadata_id) FROM kept)
    WHEN 'plan_files' THEN (SELECT count(DISTINCT file_id) FROM kept)
    ELSE (SELECT count(*) FROM pairs WHERE tin_id IN (SELECT tin_id FROM kept)) END AS rows_kept
FROM bundle_sizes
