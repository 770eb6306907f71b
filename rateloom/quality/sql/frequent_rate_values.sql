SELECT payer, negotiated_rate AS rate, (sum(count(*)) OVER (PARTITION BY payer))::BIGINT AS offer_count,
       count(*) AS count_estimate
FROM offers WHERE payer IS NOT NULL AND negotiated_rate IS NOT NULL
GROUP BY payer, negotiated_rate QUALIFY count_estimate * 500 >= offer_count
