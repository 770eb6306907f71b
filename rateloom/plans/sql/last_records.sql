SELECT npi, line_no, facility_name FROM records
QUALIFY line_no = max(line_no) OVER (PARTITION BY npi)
