SELECT 'npi_tin' AS table_name, npi FROM npi_tin
UNION ALL SELECT 'facilities', npi FROM facilities
UNION ALL SELECT 'npi_list', npi FROM npi_list
