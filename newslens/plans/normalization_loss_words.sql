-- Commonest stop-word-free tokens holding a non-ASCII letter, and their ASCII normal form.
WITH stop AS (SELECT DISTINCT lower(line) AS w FROM stopword_lines),
tok AS (SELECT unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r.,;:!?*()"''-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"''-])?|[.,;:!?*()"''-]+')) AS t FROM archive_articles),
kept AS (SELECT t FROM tok WHERE lower(t) NOT IN (SELECT w FROM stop) AND regexp_matches(regexp_replace(t, '[A-Za-z]', '', 'g'), '\pL')),
keyed AS (SELECT regexp_replace(lower(t), '^[^\pL\p{Nd}]+|[^\pL\p{Nd}]+$', '', 'g') AS token FROM kept)
SELECT token, lower(regexp_replace(token, '[^A-Za-z0-9]+', '', 'g')) AS normalized, count(*) AS count
FROM keyed GROUP BY token ORDER BY count DESC, token ASC LIMIT 20
