SELECT doc_id, item_no::INTEGER AS item_no, billing_code_type, billing_code FROM document_items
WHERE EXISTS (SELECT 1 FROM listed_codes WHERE listed_code = billing_code
              AND (listed_type IS NULL OR listed_type = billing_code_type))
