-- Every cleaned archive word with occurrences and the number of rows containing it.
WITH stop AS (SELECT DISTINCT lower(line) AS w FROM stopword_lines),
tok AS (SELECT doc_oid, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r.,;:!?*()"''-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"''-])?|[.,;:!?*()"''-]+')) AS t FROM archive_articles),
words AS (
  SELECT doc_oid, lower(regexp_replace(t, '[^A-Za-z0-9]+', '', 'g')) AS word
  FROM tok WHERE lower(t) NOT IN (SELECT w FROM stop)
)
SELECT word, count(*) AS count, count(DISTINCT doc_oid) AS documents FROM words WHERE word <> '' GROUP BY word
