WITH RECURSIVE sites AS (
    SELECT npi, regexp_replace(phone, '[^0-9]', '', 'g') AS site FROM current_records
    WHERE length(site) = 10
    UNION ALL
    SELECT npi, upper(regexp_replace(address, '[^A-Za-z0-9]', '', 'g')) || ' ' || left(postal_code, 5)
    FROM current_records WHERE regexp_matches(address, '[A-Za-z0-9]')
),
reached(npi, other) AS (
    SELECT npi, npi FROM current_records
    UNION
    SELECT r.npi, b.npi FROM reached r JOIN sites a ON a.npi = r.other JOIN sites b USING (site)
),
clusters AS (SELECT npi, min(other) AS cluster_npi, count(*) AS cluster_size FROM reached GROUP BY npi),
names AS (
    SELECT cluster_npi, facility_name AS cluster_name
    FROM clusters JOIN current_records USING (npi) WHERE facility_name IS NOT NULL
    GROUP BY cluster_npi, facility_name
    QUALIFY row_number() OVER (PARTITION BY cluster_npi ORDER BY count(*) DESC, facility_name) = 1
)
SELECT * FROM clusters LEFT JOIN names USING (cluster_npi)
