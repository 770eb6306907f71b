WITH carried AS (
    SELECT v.* REPLACE (next_month AS month)
    FROM series_values v JOIN published_months USING (payer, plan_id, month)
)
SELECT payer, plan_id, tin_id, billing_code_type, billing_code, billing_class, month,
       previous_month,
       CASE WHEN o.rate IS NULL THEN 'added' WHEN n.rate IS NULL THEN 'removed'
            WHEN n.rate > o.rate THEN 'raised' ELSE 'lowered' END AS change_type,
       o.rate AS old_rate, n.rate AS new_rate
FROM carried o
FULL JOIN series_values n
    USING (payer, plan_id, tin_id, billing_code_type, billing_code, billing_class, month)
JOIN published_months USING (payer, plan_id, month)
WHERE previous_month IS NOT NULL AND o.rate IS DISTINCT FROM n.rate
