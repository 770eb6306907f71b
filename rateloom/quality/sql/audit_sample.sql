SELECT file_id, tin_id, rate_id, billing_code, negotiated_rate, url,
       greatest(count(*) OVER (PARTITION BY file_id) / 20, 1) AS weight
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY file_id ORDER BY md5(concat_ws('|', file_id, tin_id, rate_id)), tin_id, rate_id
) <= 20
