WITH sizes AS (
    SELECT tin_id, offer_count, count(npi) AS npi_count, offer_count * count(npi) AS pair_count
    FROM (SELECT tin_id, count(*) AS offer_count FROM offers GROUP BY tin_id)
    LEFT JOIN tin_npis USING (tin_id) GROUP BY tin_id, offer_count
)
SELECT *, row_number() OVER by_size AS size_rank,
       sum(pair_count) OVER by_size / nullif(sum(pair_count) OVER (), 0) AS cumulative_share
FROM sizes WINDOW by_size AS (ORDER BY pair_count DESC, tin_id)
