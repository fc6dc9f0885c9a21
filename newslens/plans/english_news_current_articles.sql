-- Current version of every document of english_news_changes: latest delete or full-document event wins, deletes give no row.
WITH cur AS (
  SELECT 'english' AS feed, 'en' AS lang, 128 AS lim, document_key, event_id, cluster_time, first_time, full_document.source AS source, full_document.title AS title, full_document.text AS text, full_document.category AS category, full_document.date AS date, full_document.url AS url, CAST(NULL AS VARCHAR) AS comments
  FROM (
    SELECT *, min(cluster_time) OVER (PARTITION BY document_key) AS first_time,
      CASE WHEN operation_type = 'delete' OR full_document IS NOT NULL THEN
        row_number() OVER (PARTITION BY document_key, (operation_type = 'delete' OR full_document IS NOT NULL) ORDER BY cluster_time DESC, event_id DESC) END AS rn
    FROM english_news_changes
  ) WHERE rn = 1 AND operation_type IS DISTINCT FROM 'delete'
)
SELECT document_key, event_id, cluster_time, title, text, category, date, url, source FROM cur
