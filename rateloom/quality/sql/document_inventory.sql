SELECT doc_id, doc IS NOT NULL AS readable, payer, plan_id, last_updated_on,
       CASE WHEN doc IS NOT NULL THEN
           (SELECT count(*) FROM document_items i WHERE i.doc_id = d.doc_id) END AS item_count,
       CASE WHEN doc IS NOT NULL THEN
           (SELECT coalesce(sum(list_count(entry.negotiated_prices)), 0)::BIGINT
            FROM document_entries e WHERE e.doc_id = d.doc_id) END AS price_count,
       CASE WHEN doc IS NOT NULL THEN
           (SELECT count(present(group_id))
            FROM (SELECT doc_id, unnest(entry.provider_references) AS group_id
                  FROM document_entries) e
            ANTI JOIN document_definitions USING (doc_id, group_id)
            WHERE e.doc_id = d.doc_id) END AS dangling_count,
       if(body IS NULL, doc_id, min(doc_id) OVER (PARTITION BY body)) AS first_doc_id
FROM parsed_documents d LEFT JOIN document_headers USING (doc_id)
