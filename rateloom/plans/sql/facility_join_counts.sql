SELECT (SELECT count(as_npi(npi)) FROM combined_prices) AS price_rows,
       (SELECT count(*) FROM records) AS facility_rows,
       (SELECT count(*) FROM enriched_prices) AS output_rows
