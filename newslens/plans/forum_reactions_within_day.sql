-- Forum insert posts linking a news article's url within 24 hours after the article's insert.
WITH a AS (
SELECT DISTINCT 'german' AS article_feed, event_id, document_key AS article_key, full_document.url AS url, cluster_time AS article_time FROM german_news_changes WHERE operation_type = 'insert' AND full_document IS NOT NULL AND full_document.url IS NOT NULL
UNION ALL
SELECT DISTINCT 'english' AS article_feed, event_id, document_key AS article_key, full_document.url AS url, cluster_time AS article_time FROM english_news_changes WHERE operation_type = 'insert' AND full_document IS NOT NULL AND full_document.url IS NOT NULL
),
p AS (SELECT DISTINCT event_id, document_key AS post_key, full_document.url AS url, cluster_time AS post_time
      FROM forum_post_changes WHERE operation_type = 'insert' AND full_document IS NOT NULL)
SELECT a.article_feed, a.article_key, p.post_key, a.url, a.article_time, p.post_time,
  (epoch_us(p.post_time) - epoch_us(a.article_time)) / 1e6 AS delay_seconds
FROM a JOIN p ON p.url = a.url AND p.post_time >= a.article_time AND p.post_time <= a.article_time + INTERVAL 24 HOURS
