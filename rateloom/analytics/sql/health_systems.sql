WITH RECURSIVE reached(tin_id, other) AS (
    SELECT id, id FROM loaded_tins
    UNION
    SELECT r.tin_id, b.tin_id
    FROM reached r JOIN affiliations a ON a.tin_id = r.other JOIN affiliations b USING (npi)
)
SELECT r.tin_id, min(other) AS system_id, count(DISTINCT other) AS tin_count,
       count(DISTINCT npi) AS npi_count
FROM reached r LEFT JOIN affiliations a ON a.tin_id = r.other GROUP BY r.tin_id
