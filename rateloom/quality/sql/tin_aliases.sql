SELECT id AS tin_id, number_type, tax_number, min(id) OVER same AS first_tin_id,
       count(*) OVER same AS id_count,
       count(DISTINCT (tin_type, tin_value)) OVER same AS spelling_count
FROM (SELECT *, ascii_upper(tin_type) AS number_type,
             regexp_replace(tin_value, '[^0-9]', '', 'g') AS tax_number
      FROM loaded_tins)
WHERE number_type IS NOT NULL AND ltrim(tax_number, '0') <> ''
WINDOW same AS (PARTITION BY number_type, tax_number)
QUALIFY id_count > 1
