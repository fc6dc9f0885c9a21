-- Texts held by two or more current documents, with the first holder, feeds and outlets.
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
)
SELECT (min(struct_pack(f := feed, k := document_key))).f AS first_feed, (min(struct_pack(f := feed, k := document_key))).k AS first_key,
  count(*) AS documents, list_sort(list(DISTINCT feed)) AS feeds, count(DISTINCT CASE WHEN source IS NULL OR lower(regexp_replace(source, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) = '' THEN 'unknown' ELSE lower(regexp_replace(source, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) END) AS outlets,
  length(text) AS chars
FROM cur WHERE text IS NOT NULL AND NOT regexp_matches(text, '^[ \t\n\x0B\f\r]*$')
GROUP BY text HAVING count(*) >= 2
