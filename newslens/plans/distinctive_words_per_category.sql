-- Words most over-represented in each feed's cleaned category against the feed (log lift).
WITH cur AS (
  SELECT 'german' AS feed, 'de' AS lang, 512 AS lim, document_key, event_id, cluster_time, first_time, full_document.source AS source, full_document.title AS title, full_document.text AS text, full_document.category AS category, full_document.date AS date, full_document.url AS url, CAST(NULL AS VARCHAR) AS comments
  FROM (
    SELECT *, min(cluster_time) OVER (PARTITION BY document_key) AS first_time,
      CASE WHEN operation_type = 'delete' OR full_document IS NOT NULL THEN
        row_number() OVER (PARTITION BY document_key, (operation_type = 'delete' OR full_document IS NOT NULL) ORDER BY cluster_time DESC, event_id DESC) END AS rn
    FROM german_news_changes
  ) WHERE rn = 1 AND operation_type IS DISTINCT FROM 'delete'
  UNION ALL
  SELECT 'english' AS feed, 'en' AS lang, 128 AS lim, document_key, event_id, cluster_time, first_time, full_document.source AS source, full_document.title AS title, full_document.text AS text, full_document.category AS category, full_document.date AS date, full_document.url AS url, CAST(NULL AS VARCHAR) AS comments
  FROM (
    SELECT *, min(cluster_time) OVER (PARTITION BY document_key) AS first_time,
      CASE WHEN operation_type = 'delete' OR full_document IS NOT NULL THEN
        row_number() OVER (PARTITION BY document_key, (operation_type = 'delete' OR full_document IS NOT NULL) ORDER BY cluster_time DESC, event_id DESC) END AS rn
    FROM english_news_changes
  ) WHERE rn = 1 AND operation_type IS DISTINCT FROM 'delete'
  UNION ALL
  SELECT 'forum' AS feed, 'en' AS lang, 128 AS lim, document_key, event_id, cluster_time, first_time, full_document.source AS source, full_document.title AS title, full_document.text AS text, full_document.category AS category, full_document.date AS date, full_document.url AS url, full_document.comments AS comments
  FROM (
    SELECT *, min(cluster_time) OVER (PARTITION BY document_key) AS first_time,
      CASE WHEN operation_type = 'delete' OR full_document IS NOT NULL THEN
        row_number() OVER (PARTITION BY document_key, (operation_type = 'delete' OR full_document IS NOT NULL) ORDER BY cluster_time DESC, event_id DESC) END AS rn
    FROM forum_post_changes
  ) WHERE rn = 1 AND operation_type IS DISTINCT FROM 'delete'
),
stop AS (SELECT DISTINCT lower(line) AS w FROM stopword_lines),
curc AS (SELECT feed, CASE WHEN category IS NULL OR lower(regexp_replace(category, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) = '' THEN 'unknown' ELSE lower(regexp_replace(category, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) END AS category, text FROM cur),
tok AS (SELECT feed, category, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r.,;:!?*()"''-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"''-])?|[.,;:!?*()"''-]+')) AS t FROM curc),
words AS (SELECT feed, category, lower(regexp_replace(t, '[^A-Za-z0-9]+', '', 'g')) AS word FROM tok WHERE lower(t) NOT IN (SELECT w FROM stop)),
cw AS (SELECT * FROM words WHERE word <> ''),
pc AS (SELECT feed, category, word, count(*) AS count FROM cw GROUP BY ALL),
pw AS (SELECT feed, word, sum(count) AS feed_count FROM pc GROUP BY ALL),
ct AS (SELECT feed, category, sum(count) AS category_words FROM pc GROUP BY ALL),
ft AS (SELECT feed, sum(count) AS feed_words FROM pc GROUP BY ALL),
s AS (
  SELECT pc.feed, pc.category, pc.word, pc.count,
    ln((pc.count / ct.category_words) / (pw.feed_count / ft.feed_words)) AS lift
  FROM pc JOIN pw USING (feed, word) JOIN ct USING (feed, category) JOIN ft USING (feed)
  WHERE pc.count >= 5
)
SELECT feed, category, CAST(rank AS INTEGER) AS rank, word, count, lift FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, category ORDER BY lift DESC, count DESC, word) AS rank FROM s
) WHERE rank <= 10
