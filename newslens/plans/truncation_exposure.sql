-- Current documents per feed, scoreable ones, and those over the model's token limit.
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
n AS (SELECT feed, lim, len(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r.,;:!?*()"''-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"''-])?|[.,;:!?*()"''-]+')) AS n FROM cur)
SELECT feed, CAST(lim AS INTEGER) AS "limit", count(*) AS documents, count(*) FILTER (WHERE n > 0) AS scored,
  count(*) FILTER (WHERE n > lim) AS over_limit, coalesce(max(n), 0) AS max_tokens
FROM n GROUP BY feed, lim
