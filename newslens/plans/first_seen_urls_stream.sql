-- Earliest full-document event per url across feeds (time, then feed, then event id).
WITH e AS (
SELECT 'german' AS feed, document_key, event_id, cluster_time, full_document.url AS url FROM german_news_changes WHERE full_document IS NOT NULL AND full_document.url IS NOT NULL
UNION ALL
SELECT 'english' AS feed, document_key, event_id, cluster_time, full_document.url AS url FROM english_news_changes WHERE full_document IS NOT NULL AND full_document.url IS NOT NULL
UNION ALL
SELECT 'forum' AS feed, document_key, event_id, cluster_time, full_document.url AS url FROM forum_post_changes WHERE full_document IS NOT NULL AND full_document.url IS NOT NULL
)
SELECT url, feed, document_key, event_id, cluster_time FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY cluster_time, feed, event_id) AS rn FROM e
) WHERE rn = 1
