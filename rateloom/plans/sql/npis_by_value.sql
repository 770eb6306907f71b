SELECT *, as_npi(npi) AS npi_value FROM npi_tin
