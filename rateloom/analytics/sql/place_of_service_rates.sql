WITH placed AS (
    SELECT DISTINCT billing_code_type, billing_code, billing_class, payer, tin_id, rate,
           unnest(CASE
               WHEN service_code IS NULL THEN ['unspecified']
               WHEN NOT json_valid(service_code) THEN ['unreadable']
               WHEN json_type(service_code) <> 'ARRAY' THEN ['unreadable']
               WHEN json_array_length(service_code) = 0 THEN ['unspecified']
               WHEN list_distinct(json_type(service_code, '$[*]')) <> ['VARCHAR'] THEN ['unreadable']
               ELSE json_extract_string(service_code, '$[*]') END) AS place
    FROM current_base_offers
)
SELECT billing_code_type, billing_code, billing_class, place, count(*) AS value_count,
       min(rate) AS min_rate, max(rate) AS max_rate, median(rate::DOUBLE) AS median_rate
FROM placed GROUP BY ALL
