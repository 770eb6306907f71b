WITH weights AS (
    SELECT state, city, specialty, tin_id, 1 / count(*) OVER (PARTITION BY npi) AS weight,
           count(DISTINCT npi) OVER (PARTITION BY state, city, specialty) AS provider_count
    FROM tin_npis JOIN located_records USING (npi)
    WHERE specialty IS NOT NULL AND tin_id IN (SELECT tin_id FROM current_offers)
)
SELECT state, city, specialty, provider_count, count(*) AS tin_count, max(share) AS top_share,
       10000 * sum(share * share) AS hhi
FROM (SELECT state, city, specialty, provider_count, tin_id, sum(weight / provider_count) AS share
      FROM weights GROUP BY ALL)
GROUP BY ALL
