SELECT as_npi(t.npi) AS npi, present(tin_id) AS tin_id FROM npi_tin t
WHERE as_npi(t.npi) IS NOT NULL
