-- Distinct full-document events of the three feeds in one schema.
SELECT DISTINCT 'german' AS feed, event_id, cluster_time, operation_type, document_key, full_document.source AS source, full_document.title AS title, full_document.text AS text, full_document.category AS category, full_document.date AS date, full_document.url AS url, CAST(NULL AS VARCHAR) AS comments
FROM german_news_changes WHERE full_document IS NOT NULL
UNION ALL
SELECT DISTINCT 'english' AS feed, event_id, cluster_time, operation_type, document_key, full_document.source AS source, full_document.title AS title, full_document.text AS text, full_document.category AS category, full_document.date AS date, full_document.url AS url, CAST(NULL AS VARCHAR) AS comments
FROM english_news_changes WHERE full_document IS NOT NULL
UNION ALL
SELECT DISTINCT 'forum' AS feed, event_id, cluster_time, operation_type, document_key, full_document.source AS source, full_document.title AS title, full_document.text AS text, full_document.category AS category, full_document.date AS date, full_document.url AS url, full_document.comments AS comments
FROM forum_post_changes WHERE full_document IS NOT NULL
