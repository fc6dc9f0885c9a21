-- The cleaned word array of every archive article.
WITH stop AS (SELECT list(DISTINCT lower(line)) AS ws FROM stopword_lines)
SELECT doc_oid,
  list_filter(list_transform(list_filter(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r.,;:!?*()"''-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"''-])?|[.,;:!?*()"''-]+'), lambda t: NOT list_contains(ws, lower(t))),
    lambda t: lower(regexp_replace(t, '[^A-Za-z0-9]+', '', 'g'))), lambda w: w <> '') AS features
FROM archive_articles, stop
