-- Share of stop-word tokens per feed (current documents) and the archive.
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
fa AS (SELECT feed, text FROM cur UNION ALL SELECT 'archive' AS feed, text FROM archive_articles),
stop AS (SELECT DISTINCT lower(line) AS w FROM stopword_lines),
tok AS (SELECT feed, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r.,;:!?*()"''-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"''-])?|[.,;:!?*()"''-]+')) AS t FROM fa)
SELECT feed, count(*) AS tokens, count(*) FILTER (WHERE lower(t) IN (SELECT w FROM stop)) AS stopwords,
  count(*) FILTER (WHERE lower(t) IN (SELECT w FROM stop)) / count(*) AS share
FROM tok GROUP BY feed
