-- Tokens of every archive text without stop words (case ignored), order kept.
WITH stop AS (SELECT list(DISTINCT lower(line)) AS ws FROM stopword_lines)
SELECT doc_oid, list_filter(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r.,;:!?*()"''-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"''-])?|[.,;:!?*()"''-]+'), lambda t: NOT list_contains(ws, lower(t))) AS cleaned
FROM archive_articles, stop
