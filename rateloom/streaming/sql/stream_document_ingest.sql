WITH newest AS (
    SELECT doc_id FROM document_headers
    WHERE payer IS NOT NULL AND plan_id IS NOT NULL AND last_updated_on IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payer, plan_id ORDER BY last_updated_on DESC, fetched_at DESC, doc_id DESC) = 1
)
SELECT payer, plan_id, billing_code_type, billing_code, billing_class, doc_id, last_updated_on,
       min(rate) AS min_rate, max(rate) AS max_rate,
       len(list_distinct(flatten(list(npis)))) AS provider_count
FROM base_quotes JOIN newest USING (doc_id) GROUP BY ALL
