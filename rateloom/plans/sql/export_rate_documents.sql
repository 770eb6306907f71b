SELECT file_id, payer, last_updated_on, billing_code_type_version, billing_code, billing_code_type,
       count(DISTINCT rate_id) AS entry_count, count(*) AS quote_count,
       count(*) FILTER (
           NOT regexp_full_match(billing_code_modifier, '[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*')
       ) AS modified_count,
       list_unique(flatten(list(coalesce(npis, []))))::BIGINT AS provider_count,
       sum(negotiated_rate) AS rate_sum
FROM offers LEFT JOIN (SELECT tin_id, list(npi) AS npis FROM tin_npis GROUP BY tin_id) USING (tin_id)
GROUP BY ALL
