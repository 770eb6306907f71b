SELECT url, count(*) OVER same AS attempt_count, min(fetched_at) OVER same AS first_fetched_at,
       fetched_at AS last_fetched_at,
       CASE left(ltrim(coalesce(body, ''), E' \t\r\n'), 1)
            WHEN '' THEN 'empty' WHEN '<' THEN 'error_page' WHEN '{' THEN 'damaged_json'
            ELSE 'other_content' END AS fault
FROM parsed_documents
WINDOW same AS (PARTITION BY url)
QUALIFY bool_and(doc IS NULL) OVER same
    AND row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) = 1
