WITH counts AS (
    SELECT npi, count(DISTINCT t.id) AS tin_count, count(rate_id) AS offer_count,
           count(procedure_name) AS named_count,
           count(procedure_name) FILTER (billing_code_modifier IS NULL) AS shown_count
    FROM listed_npis
    LEFT JOIN tin_npis n USING (npi)
    LEFT JOIN loaded_tins t ON t.id = n.tin_id
    LEFT JOIN offers o ON o.tin_id = t.id
    LEFT JOIN procedure_names USING (billing_code)
    GROUP BY npi
)
SELECT *, CASE WHEN tin_count = 0 THEN 'no_tin' WHEN offer_count = 0 THEN 'no_offer'
               WHEN named_count = 0 THEN 'no_named_offer' WHEN shown_count = 0 THEN 'only_modified'
               WHEN record_count = 0 THEN 'no_record' ELSE 'shown' END AS status
FROM (SELECT *, (SELECT count(*) FROM records r WHERE r.npi = c.npi) AS record_count FROM counts c)
