WITH published AS (
    SELECT payer, plan_id, date_trunc('month', last_updated_on)::DATE AS month
    FROM (FROM loaded_files UNION ALL BY NAME FROM document_headers)
    WHERE payer IS NOT NULL AND plan_id IS NOT NULL AND last_updated_on IS NOT NULL
),
calendar AS (
    SELECT payer, plan_id, unnest(generate_series(
        min(month), (SELECT max(month) FROM published), INTERVAL 1 MONTH))::DATE AS month
    FROM published GROUP BY payer, plan_id
),
lacking AS (
    SELECT *, year(month) * 12 + month(month)
              - row_number() OVER (PARTITION BY payer, plan_id ORDER BY month) AS run
    FROM calendar ANTI JOIN published USING (payer, plan_id, month)
)
SELECT payer, plan_id, min(month) AS first_month, max(month) AS last_month,
       count(*)::INTEGER AS month_count, max(month) = (SELECT max(month) FROM published) AS ongoing
FROM lacking GROUP BY payer, plan_id, run
