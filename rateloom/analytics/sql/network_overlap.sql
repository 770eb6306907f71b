WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY payer, plan_id) AS size
    FROM (SELECT DISTINCT payer, plan_id, npi FROM current_offers JOIN tin_npis USING (tin_id))
)
SELECT a.payer AS payer_a, a.plan_id AS plan_id_a, b.payer AS payer_b, b.plan_id AS plan_id_b,
       a.size AS size_a, b.size AS size_b, count(*) AS shared_count,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b USING (npi)
WHERE (a.payer, a.plan_id) < (b.payer, b.plan_id) GROUP BY 1, 2, 3, 4, 5, 6
