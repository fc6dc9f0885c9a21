-- Every token reduced to lower-case ASCII letters and digits; empty ones dropped.
SELECT doc_oid,
  list_filter(list_transform(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r.,;:!?*()"''-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"''-])?|[.,;:!?*()"''-]+'), lambda t: lower(regexp_replace(t, '[^A-Za-z0-9]+', '', 'g'))), lambda w: w <> '') AS normalized
FROM archive_articles
