-- One row per event and feed with its number of delivered copies.
SELECT 'german' AS feed, event_id, cluster_time, received_at, operation_type, document_key, full_document IS NOT NULL AS has_document, count(*) AS copies
FROM german_news_changes GROUP BY ALL
UNION ALL
SELECT 'english' AS feed, event_id, cluster_time, received_at, operation_type, document_key, full_document IS NOT NULL AS has_document, count(*) AS copies
FROM english_news_changes GROUP BY ALL
UNION ALL
SELECT 'forum' AS feed, event_id, cluster_time, received_at, operation_type, document_key, full_document IS NOT NULL AS has_document, count(*) AS copies
FROM forum_post_changes GROUP BY ALL
