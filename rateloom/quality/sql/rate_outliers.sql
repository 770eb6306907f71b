WITH observations AS (
    SELECT payer, tin_id, billing_code_type, billing_code, billing_class, rate,
           count(*) AS offer_count
    FROM base_offers GROUP BY ALL
),
medians AS (
    SELECT billing_code_type, billing_code, billing_class, median(rate::DOUBLE) AS median_rate,
           quantile_disc(rate, 0.5) - quantile_disc(-rate, 0.5) AS middle_sum
    FROM observations GROUP BY ALL HAVING count(*) >= 5
)
SELECT o.* EXCLUDE (offer_count), median_rate,
       if(rate > 5 * middle_sum, 'high', 'low') AS direction, offer_count
FROM observations o JOIN medians USING (billing_code_type, billing_code, billing_class)
WHERE rate > 5 * middle_sum OR 20 * rate < middle_sum
