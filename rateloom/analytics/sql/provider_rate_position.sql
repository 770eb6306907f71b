SELECT npi, payer, billing_code_type, billing_code, billing_class, state, city, rate,
       count(*) OVER peers AS peer_count, rank() OVER (peers ORDER BY rate) - 1 AS cheaper_count,
       median(rate::DOUBLE) OVER peers AS market_median, rate::DOUBLE / market_median AS ratio
FROM npi_rates JOIN located_records USING (npi)
WINDOW peers AS (PARTITION BY payer, billing_code_type, billing_code, billing_class, state, city)
