SELECT as_npi(t.npi) AS npi, present(tin_id) AS tin_id, r.npi AS facility_npi,
       r.* EXCLUDE (line_no, npi, taxonomy_codes)
FROM npi_tin t LEFT JOIN records r ON r.npi = as_npi(t.npi)
WHERE as_npi(t.npi) IS NOT NULL
