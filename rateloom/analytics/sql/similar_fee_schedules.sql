WITH schedules AS (
    SELECT payer, lines, min(tin_id) AS tin_id
    FROM (SELECT payer, tin_id,
                 list_sort(list((billing_code_type, billing_code, billing_class, rate))) AS lines
          FROM schedule_lines GROUP BY ALL HAVING count(*) >= 5)
    GROUP BY ALL
),
elements AS (SELECT payer, tin_id, len(lines) AS size, unnest(lines) AS line FROM schedules)
SELECT payer, a.tin_id AS tin_id_a, b.tin_id AS tin_id_b, count(*) AS shared_count,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM elements a JOIN elements b USING (payer, line) WHERE a.tin_id < b.tin_id
GROUP BY payer, a.tin_id, b.tin_id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
