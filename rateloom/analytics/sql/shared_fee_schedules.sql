WITH schedules AS (
    SELECT payer, tin_id, count(*) AS line_count,
           list_sort(list((billing_code_type, billing_code, billing_class, rate))) AS lines
    FROM schedule_lines GROUP BY ALL
)
SELECT payer, tin_id, line_count, min(tin_id) OVER same AS schedule_tin_id,
       count(*) OVER same AS tin_count
FROM schedules WINDOW same AS (PARTITION BY payer, lines)
