SELECT line_no, npi, coalesce(array_to_string(taxonomy_codes, ', '), '') AS combined_taxonomy_codes
FROM records
