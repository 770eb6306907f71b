SELECT * EXCLUDE (taxonomy_codes) FROM records
