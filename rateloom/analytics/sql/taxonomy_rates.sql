SELECT taxonomy_code, billing_code_type, billing_code, billing_class,
       count(DISTINCT npi) AS provider_count, count(*) AS value_count, min(rate) AS min_rate,
       max(rate) AS max_rate, median(rate::DOUBLE) AS median_rate
FROM npi_rates
JOIN (SELECT npi, unnest(list_distinct(taxonomy_codes)) AS taxonomy_code FROM current_records)
    USING (npi)
GROUP BY ALL
