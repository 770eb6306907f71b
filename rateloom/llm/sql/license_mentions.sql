WITH
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
),
passages AS (
    SELECT doc_id, i - 1 AS start, string_agg(word || ' ', '') OVER four AS passage
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM worded)
    WINDOW four AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
),
mentions AS (
    SELECT doc_id, start,
           CASE WHEN passage ^@ 'under the mit license ' THEN 'mit'
                WHEN passage ^@ 'apache license version 2 ' THEN 'apache-2'
                WHEN passage ^@ 'cc by nc ' THEN 'cc-by-nc' END AS license
    FROM passages WHERE license IS NOT NULL
)
SELECT doc_id, any_value(len(w)) AS n_words, count(license) AS n_base, min(start) AS first_word,
       max(start) AS last_word,
       coalesce(string_agg(DISTINCT license, ',' ORDER BY license), '') AS base_labels
FROM worded LEFT JOIN mentions USING (doc_id) GROUP BY doc_id
