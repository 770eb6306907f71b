SELECT npi, count(r.line_no) AS record_count, count(DISTINCT facility_name) AS name_count,
       tin_count, offer_count, payer_count
FROM (SELECT npi, count(DISTINCT tin_id) AS tin_count, count(*) AS offer_count,
             count(DISTINCT payer) AS payer_count
      FROM offers JOIN tin_npis USING (tin_id) GROUP BY npi)
LEFT JOIN records r USING (npi)
GROUP BY ALL HAVING record_count <> 1
