-- Top 20 cleaned words of archive_articles: tokenize, drop stop words ignoring case,
-- delete non [A-Za-z0-9], lower-case, drop empty words, count occurrences.
WITH stop AS (SELECT DISTINCT lower(line) AS w FROM stopword_lines),
tok AS (SELECT unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r.,;:!?*()"''-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"''-])?|[.,;:!?*()"''-]+')) AS t FROM archive_articles),
words AS (
  SELECT lower(regexp_replace(t, '[^A-Za-z0-9]+', '', 'g')) AS word
  FROM tok WHERE lower(t) NOT IN (SELECT w FROM stop)
)
SELECT word, count(*) AS count FROM words WHERE word <> ''
GROUP BY word ORDER BY count DESC, word ASC LIMIT 20
