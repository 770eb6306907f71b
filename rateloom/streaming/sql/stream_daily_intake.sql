SELECT regexp_extract(url, '://([^/]*)', 1) AS host, fetched_at::DATE AS fetch_day,
       count(*) AS document_count, count(*) - count(doc) AS unreadable_count,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
       count(*) FILTER (fetch_no > 1) AS repeat_count
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, doc_id) AS fetch_no
      FROM parsed_documents)
GROUP BY ALL
