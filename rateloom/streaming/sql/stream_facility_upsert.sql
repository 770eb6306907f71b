SELECT npi, line_no, facility_name, city, state, as_day(c.last_update_date) AS last_update_date,
       coalesce(array_to_string(taxonomy_codes, ', '), '') AS combined_taxonomy_codes, record_count
FROM current_records c JOIN (SELECT npi, count(*) AS record_count FROM records GROUP BY npi) USING (npi)
