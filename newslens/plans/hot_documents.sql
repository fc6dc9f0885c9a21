-- The ten documents with most distinct events, with their share of the feed's events.
WITH ev AS (
SELECT DISTINCT 'german' AS feed, event_id, cluster_time, received_at, operation_type, document_key, full_document IS NOT NULL AS has_doc FROM german_news_changes
UNION ALL
SELECT DISTINCT 'english' AS feed, event_id, cluster_time, received_at, operation_type, document_key, full_document IS NOT NULL AS has_doc FROM english_news_changes
UNION ALL
SELECT DISTINCT 'forum' AS feed, event_id, cluster_time, received_at, operation_type, document_key, full_document IS NOT NULL AS has_doc FROM forum_post_changes
),
per AS (SELECT feed, document_key, count(*) AS events FROM ev GROUP BY ALL),
tot AS (SELECT feed, count(*) AS total FROM ev GROUP BY feed)
SELECT CAST(row_number() OVER (ORDER BY events DESC, feed, document_key) AS INTEGER) AS rank,
       feed, document_key, events, events / total AS share
FROM per JOIN tot USING (feed)
ORDER BY rank LIMIT 10
