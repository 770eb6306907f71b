WITH markets AS (SELECT DISTINCT tin_id, state, city FROM tin_npis JOIN located_records USING (npi)),
by_city AS (
    SELECT payer, billing_code_type, billing_code, billing_class, state, city, count(*) AS n,
           median(price) AS m
    FROM tin_prices JOIN markets USING (tin_id) GROUP BY ALL
),
by_state AS (
    SELECT payer, billing_code_type, billing_code, billing_class, state, count(*) AS n,
           median(price) AS m
    FROM tin_prices JOIN (SELECT DISTINCT tin_id, state FROM markets) USING (tin_id) GROUP BY ALL
),
overall AS (
    SELECT payer, billing_code_type, billing_code, billing_class, count(*) AS n, median(price) AS m
    FROM tin_prices GROUP BY ALL
)
SELECT c.* EXCLUDE (n, m),
       CASE WHEN c.n >= 3 THEN 'city' WHEN s.n >= 3 THEN 'state' ELSE 'all' END AS area_level,
       CASE WHEN c.n >= 3 THEN c.n WHEN s.n >= 3 THEN s.n ELSE o.n END AS tin_count,
       CASE WHEN c.n >= 3 THEN c.m WHEN s.n >= 3 THEN s.m ELSE o.m END AS median_rate
FROM by_city c
JOIN by_state s USING (payer, billing_code_type, billing_code, billing_class, state)
JOIN overall o USING (payer, billing_code_type, billing_code, billing_class)
