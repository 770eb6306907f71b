SELECT billing_code,
       CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS area_level,
       state, city, min(procedure_name) AS procedure_name, count(*) AS row_count,
       count(DISTINCT npi) AS provider_count, min(negotiated_rate) AS min_rate,
       max(negotiated_rate) AS max_rate, avg(negotiated_rate::DOUBLE) AS mean_rate
FROM final_prices
WHERE negotiated_rate > 0 AND negotiated_type IN ('negotiated', 'fee schedule', 'derived')
GROUP BY billing_code, ROLLUP (state, city)
