WITH
worded AS (
    SELECT is_item, id, regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[\pL\pM\pN]+') AS w
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, min(item_id), text FROM benchmark GROUP BY text
    )
),
placed AS (
    SELECT is_item, id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM worded
),
shingles AS (
    SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER five AS shingle FROM placed
    WINDOW five AS (PARTITION BY is_item, id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY i <= greatest(n - 4, 1)
),
wanted AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item),
leaks AS (
    SELECT held.id AS doc_id, wanted.id AS item_id, count(*) / size AS containment
    FROM shingles held JOIN wanted USING (shingle) WHERE NOT held.is_item
    GROUP BY held.id, wanted.id, size HAVING containment >= 0.8
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       coalesce(max(containment), 0) AS containment,
       first(item_id ORDER BY leaks.containment DESC, item_id DESC) AS item_id
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
