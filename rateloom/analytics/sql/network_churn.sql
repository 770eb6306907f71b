WITH members AS (
    SELECT *, min(month) OVER (PARTITION BY payer, plan_id, npi) AS first_month
    FROM (SELECT DISTINCT payer, plan_id, month, npi FROM offers JOIN tin_npis USING (tin_id))
),
carried AS (
    SELECT payer, plan_id, next_month AS month, npi
    FROM members JOIN published_months USING (payer, plan_id, month)
)
SELECT payer, plan_id, month, count(m.npi) AS provider_count,
       count(m.npi) FILTER (c.npi IS NULL) AS joined_count,
       count(m.npi) FILTER (c.npi IS NULL AND first_month < month) AS returned_count,
       count(c.npi) FILTER (m.npi IS NULL) AS left_count
FROM members m FULL JOIN carried c USING (payer, plan_id, month, npi)
RIGHT JOIN published_months USING (payer, plan_id, month)
GROUP BY payer, plan_id, month
