WITH expiries AS (
    SELECT DISTINCT payer, plan_id, tin_id, billing_code_type, billing_code, billing_class,
           expiration_date
    FROM base_offers WHERE plan_id IS NOT NULL AND expiration_date >= last_updated_on
),
around AS (
    SELECT e.*, month, next_month FROM expiries e JOIN published_months USING (payer, plan_id)
    WHERE month <= expiration_date AND expiration_date < next_month
)
SELECT payer, expiration_date, count(*) AS series_count,
       count(*) FILTER (new_rate = rate) AS unchanged_count,
       count(*) FILTER (new_rate > rate) AS raised_count,
       count(*) FILTER (new_rate < rate) AS lowered_count,
       count(*) FILTER (new_rate IS NULL) AS withdrawn_count
FROM around
JOIN series_values
    USING (payer, plan_id, tin_id, billing_code_type, billing_code, billing_class, month)
LEFT JOIN (SELECT * RENAME (month AS next_month, rate AS new_rate) FROM series_values)
    USING (payer, plan_id, tin_id, billing_code_type, billing_code, billing_class, next_month)
GROUP BY payer, expiration_date
