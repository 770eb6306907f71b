SELECT month, payer, billing_code_type, billing_code, billing_class, count(*) AS value_count,
       count(DISTINCT tin_id) AS tin_count, min(rate) AS min_rate, max(rate) AS max_rate,
       avg(rate::DOUBLE) AS mean_rate, quantile_cont(rate::DOUBLE, 0.25) AS p25,
       median(rate::DOUBLE) AS median_rate, quantile_cont(rate::DOUBLE, 0.75) AS p75
FROM (SELECT DISTINCT month, payer, billing_code_type, billing_code, billing_class, tin_id, rate
      FROM base_offers)
GROUP BY ALL
