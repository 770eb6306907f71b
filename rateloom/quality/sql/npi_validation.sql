WITH spellings AS (
    SELECT table_name, coalesce(present(npi), '') AS raw_npi, count(*) AS row_count
    FROM (SELECT 'npi_tin' AS table_name, npi FROM npi_tin
          UNION ALL SELECT 'facilities', npi FROM facilities
          UNION ALL SELECT 'npi_list', npi FROM npi_list)
    GROUP BY ALL
)
SELECT table_name, raw_npi, npi,
       CASE WHEN raw_npi = '' THEN 'missing'
            WHEN as_number(raw_npi) IS NULL THEN 'not_a_number'
            WHEN npi IS NULL THEN 'not_whole'
            WHEN npi NOT BETWEEN 1000000000 AND 9999999999 THEN 'wrong_length'
            -- The prefix 80840 adds 24 to the Luhn sum.
            WHEN (24 + list_sum([
                if(i % 2 = 1, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][(npi::VARCHAR)[i]::INTEGER + 1],
                   (npi::VARCHAR)[i]::INTEGER) FOR i IN range(1, 11)])) % 10 <> 0
                THEN 'bad_check_digit'
            ELSE 'valid' END AS status,
       row_count
FROM (SELECT *, as_npi(raw_npi) AS npi FROM spellings)
