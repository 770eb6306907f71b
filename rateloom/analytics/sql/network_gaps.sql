WITH served AS (
    SELECT payer, plan_id, state, city, count(DISTINCT npi) AS provider_count,
           count(DISTINCT listed_code) AS covered_count, list(DISTINCT listed_code) AS covered
    FROM current_base_offers JOIN tin_npis USING (tin_id) JOIN located_records USING (npi)
    LEFT JOIN listed_codes
        ON listed_code = billing_code AND coalesce(listed_type = billing_code_type, true)
    GROUP BY ALL
)
SELECT * EXCLUDE (covered, wanted),
       list_sort([code FOR code IN wanted IF NOT list_contains(covered, code)]) AS missing_codes
FROM (SELECT *, (SELECT coalesce(list(DISTINCT listed_code), []) FROM listed_codes) AS wanted
      FROM served)
