WITH RECURSIVE reached(npi, hops, nearest_listed_npi) USING KEY (npi) AS (
    SELECT npi, 0, npi FROM listed_npis WHERE npi BETWEEN 1000000000 AND 9999999999
    UNION ALL
    SELECT b.npi, min(hops) + 1, min(nearest_listed_npi)
    FROM reached JOIN affiliations a USING (npi) JOIN affiliations b USING (tin_id)
    WHERE b.npi NOT IN (SELECT npi FROM recurring.reached) GROUP BY b.npi
)
SELECT * FROM reached
