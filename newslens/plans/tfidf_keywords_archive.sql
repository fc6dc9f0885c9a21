-- Five highest TF-IDF cleaned words per archive article.
WITH stop AS (SELECT DISTINCT lower(line) AS w FROM stopword_lines),
tok AS (SELECT doc_oid, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r.,;:!?*()"''-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"''-])?|[.,;:!?*()"''-]+')) AS t FROM archive_articles),
words AS (
  SELECT doc_oid, lower(regexp_replace(t, '[^A-Za-z0-9]+', '', 'g')) AS word
  FROM tok WHERE lower(t) NOT IN (SELECT w FROM stop)
),
tf AS (SELECT doc_oid, word, count(*) AS tf FROM words WHERE word <> '' GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
n AS (SELECT count(DISTINCT doc_oid) AS n FROM tf),
scored AS (SELECT doc_oid, word, tf * ln(n.n / df.df) AS tfidf FROM tf JOIN df USING (word), n),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_oid ORDER BY tfidf DESC, word ASC) AS rank FROM scored)
SELECT doc_oid, rank, word, tfidf FROM r WHERE rank <= 5
