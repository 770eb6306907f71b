WITH benchmarks AS (
    SELECT billing_code_type, billing_code, billing_class,
           quantile_disc(rate, 0.5) - quantile_disc(-rate, 0.5) AS middle_sum
    FROM schedule_lines GROUP BY ALL HAVING count(*) >= 5
),
amounts AS (
    SELECT DISTINCT doc_id, billing_code_type, billing_code, billing_class, rate FROM base_quotes
)
SELECT doc_id, count(rate) AS amount_count, count(middle_sum) AS checked_count,
       count(*) FILTER (2 * rate > 5 * middle_sum) AS high_count,
       count(*) FILTER (10 * rate < middle_sum) AS low_count,
       high_count + low_count > 0.05 * checked_count AS alert
FROM document_headers LEFT JOIN amounts USING (doc_id)
LEFT JOIN benchmarks USING (billing_code_type, billing_code, billing_class)
GROUP BY doc_id
