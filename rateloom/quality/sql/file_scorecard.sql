SELECT f.id AS file_id, f.payer, f.last_updated_on,
       (SELECT count(*) FROM links l WHERE l.file_id = f.id) AS link_rows,
       (SELECT count(DISTINCT l) FROM links l WHERE l.file_id = f.id) AS distinct_links,
       count(o.file_id) AS offer_count,
       count(*) FILTER (expiration_date < f.last_updated_on) AS expired_count,
       count(o.file_id) FILTER (coalesce(negotiated_rate, 0) <= 0) AS no_amount_count,
       count(*) FILTER (negotiated_type IN ('percentage', 'per diem')) AS non_dollar_count,
       count(billing_code_modifier) AS modifier_count,
       (SELECT count(*) FROM base_offers b WHERE b.file_id = f.id) AS base_count,
       (SELECT count(*) FROM base_offers b WHERE b.file_id = f.id)
           / (SELECT nullif(count(DISTINCT l), 0) FROM links l WHERE l.file_id = f.id) AS usable_share
FROM loaded_files f LEFT JOIN offers o ON o.file_id = f.id
GROUP BY f.id, f.payer, f.last_updated_on
