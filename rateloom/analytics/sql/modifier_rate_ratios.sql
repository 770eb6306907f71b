WITH lowest AS (
    SELECT payer, file_id, tin_id, billing_code_type, billing_code, billing_class,
           billing_code_modifier, min(rate)::DOUBLE AS rate
    FROM dollar_offers GROUP BY ALL
)
SELECT m.payer, m.billing_code_modifier, count(b.rate) AS pair_count,
       count(*) - count(b.rate) AS unpaired_count, median(m.rate / b.rate) AS median_ratio
FROM lowest m
LEFT JOIN (SELECT * FROM lowest WHERE billing_code_modifier IS NULL) b
    USING (file_id, tin_id, billing_code_type, billing_code, billing_class)
WHERE m.billing_code_modifier IS NOT NULL GROUP BY ALL
