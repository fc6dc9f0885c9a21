-- Texts held by two or more archive rows.
SELECT min(doc_oid) AS first_oid, count(*) AS copies, length(text) AS chars, list_sort(list(doc_oid)) AS doc_oids
FROM archive_articles
WHERE text IS NOT NULL AND NOT regexp_matches(text, '^[ \t\n\x0B\f\r]*$')
GROUP BY text HAVING count(*) >= 2
