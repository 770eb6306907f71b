WITH lowest AS (SELECT * EXCLUDE (rate), min(rate) AS rate FROM schedule_lines GROUP BY ALL)
SELECT a.payer AS payer_a, b.payer AS payer_b, count(*) AS match_count,
       count(DISTINCT tin_id) AS tin_count, count(*) FILTER (a.rate < b.rate) AS a_cheaper,
       count(*) FILTER (b.rate < a.rate) AS b_cheaper,
       count(*) FILTER (a.rate = b.rate) AS equal_count,
       median(a.rate::DOUBLE / b.rate::DOUBLE) AS median_ratio
FROM lowest a JOIN lowest b USING (tin_id, billing_code_type, billing_code, billing_class)
WHERE a.payer < b.payer GROUP BY ALL
