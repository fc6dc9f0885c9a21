-- Distinct change events per feed, UTC hour and operation.
WITH ev AS (
SELECT DISTINCT 'german' AS feed, event_id, cluster_time, operation_type FROM german_news_changes
UNION ALL
SELECT DISTINCT 'english' AS feed, event_id, cluster_time, operation_type FROM english_news_changes
UNION ALL
SELECT DISTINCT 'forum' AS feed, event_id, cluster_time, operation_type FROM forum_post_changes
)
SELECT feed, date_trunc('hour', cluster_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, operation_type, count(*) AS events
FROM ev GROUP BY ALL
