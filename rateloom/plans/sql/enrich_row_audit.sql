SELECT count(*) AS price_rows_read, count(npi) AS price_rows,
       (SELECT count(*) FROM facilities) AS facility_rows_read,
       (SELECT count(*) FROM records) AS facility_rows,
       count(npi) FILTER (matches IS NULL) AS unmatched_rows,
       count(npi) FILTER (matches > 1) AS multiplied_rows,
       (SELECT count(*) FROM enriched_prices) AS output_rows
FROM (SELECT as_npi(p.npi) AS npi FROM combined_prices p)
LEFT JOIN (SELECT npi, count(*) AS matches FROM records GROUP BY npi) USING (npi)
