-- Per feed and UTC day of cluster_time: events, those over an hour late, and the largest lag in seconds.
WITH ev AS (
SELECT DISTINCT 'german' AS feed, event_id, cluster_time, received_at, operation_type, document_key, full_document IS NOT NULL AS has_doc FROM german_news_changes
UNION ALL
SELECT DISTINCT 'english' AS feed, event_id, cluster_time, received_at, operation_type, document_key, full_document IS NOT NULL AS has_doc FROM english_news_changes
UNION ALL
SELECT DISTINCT 'forum' AS feed, event_id, cluster_time, received_at, operation_type, document_key, full_document IS NOT NULL AS has_doc FROM forum_post_changes
)
SELECT feed, CAST(cluster_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(cluster_time)) / 1e6 > 3600) AS late,
       max((epoch_us(received_at) - epoch_us(cluster_time)) / 1e6) AS max_lag_seconds
FROM ev GROUP BY ALL
