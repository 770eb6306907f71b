WITH listed_offers AS (
    SELECT *, tin_id IN (SELECT tin_id FROM tin_npis) AS has_npi
    FROM offers LEFT JOIN procedure_names USING (billing_code)
    WHERE EXISTS (SELECT 1 FROM listed_codes WHERE listed_code = billing_code
                  AND (listed_type IS NULL OR listed_type = billing_code_type))
),
counts AS (
    SELECT billing_code, count(rate_id) AS offer_count, count(procedure_name) AS named_count,
           count(procedure_name) FILTER (billing_code_modifier IS NULL) AS unmodified_count,
           count(procedure_name) FILTER (billing_code_modifier IS NULL AND has_npi) AS shown_count
    FROM (SELECT DISTINCT listed_code AS billing_code FROM listed_codes)
    LEFT JOIN listed_offers USING (billing_code)
    GROUP BY billing_code
)
SELECT *, CASE WHEN offer_count = 0 THEN 'no_offer' WHEN named_count = 0 THEN 'no_name'
               WHEN unmodified_count = 0 THEN 'only_modified'
               WHEN shown_count = 0 THEN 'no_provider' ELSE 'shown' END AS status
FROM counts
