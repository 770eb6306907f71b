SELECT tin_id, count(*) AS cell_count, geomean(ratio) AS price_index, max(ratio) AS max_ratio
FROM (SELECT tin_id, price / median(price) OVER cell AS ratio FROM tin_prices
      WINDOW cell AS (PARTITION BY payer, billing_code_type, billing_code, billing_class)
      QUALIFY count(*) OVER cell >= 3)
GROUP BY tin_id
