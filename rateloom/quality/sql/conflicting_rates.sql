SELECT file_id, tin_id, billing_code_type, billing_code, billing_class, service_code,
       count(DISTINCT rate) AS rate_count, min(rate) AS min_rate, max(rate) AS max_rate,
       max(rate)::DOUBLE / min(rate)::DOUBLE AS spread
FROM base_offers GROUP BY ALL HAVING rate_count > 1
