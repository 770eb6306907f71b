SELECT DISTINCT payer, plan_id, tin_id, rate_id, billing_code, negotiated_rate, last_updated_on
FROM current_offers
