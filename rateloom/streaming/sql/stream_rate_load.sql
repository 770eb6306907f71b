SELECT id, line_no, code_id, rate_metadata_id, negotiated_rate,
       count(*) OVER (PARTITION BY id) AS row_count
FROM checked_rates WHERE reason IS NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
