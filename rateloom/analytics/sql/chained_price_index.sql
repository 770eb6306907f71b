WITH months AS (
    SELECT *, lag(month) OVER (PARTITION BY payer ORDER BY month) AS previous_month
    FROM (SELECT DISTINCT payer, month FROM series_values)
),
steps AS (
    SELECT payer, month, count(o.rate) AS matched_count,
           coalesce(geomean(n.rate::DOUBLE / o.rate::DOUBLE), 1) AS link_ratio
    FROM series_values n JOIN months USING (payer, month)
    LEFT JOIN (SELECT * RENAME (month AS previous_month) FROM series_values) o
        USING (payer, plan_id, tin_id, billing_code_type, billing_code, billing_class, previous_month)
    GROUP BY payer, month
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY payer ORDER BY month) AS price_index
FROM steps
