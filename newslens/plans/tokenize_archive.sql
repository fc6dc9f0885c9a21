-- Tokens of every archive text.
SELECT doc_oid, regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r.,;:!?*()"''-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"''-])?|[.,;:!?*()"''-]+') AS tokens FROM archive_articles
