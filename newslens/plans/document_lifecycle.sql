-- Per feed and document: distinct events, versions, first/last time, and deleted by the current version rule.
WITH ev AS (
SELECT DISTINCT 'german' AS feed, event_id, cluster_time, received_at, operation_type, document_key, full_document IS NOT NULL AS has_doc FROM german_news_changes
UNION ALL
SELECT DISTINCT 'english' AS feed, event_id, cluster_time, received_at, operation_type, document_key, full_document IS NOT NULL AS has_doc FROM english_news_changes
UNION ALL
SELECT DISTINCT 'forum' AS feed, event_id, cluster_time, received_at, operation_type, document_key, full_document IS NOT NULL AS has_doc FROM forum_post_changes
),
latest AS (
  SELECT feed, document_key, operation_type = 'delete' AS deleted,
         row_number() OVER (PARTITION BY feed, document_key ORDER BY cluster_time DESC, event_id DESC) AS rn
  FROM ev WHERE operation_type = 'delete' OR has_doc
)
SELECT e.feed, e.document_key, count(*) AS events, count(*) FILTER (WHERE has_doc) AS versions,
       min(cluster_time) AS first_time, max(cluster_time) AS last_time,
       coalesce(any_value(l.deleted), false) AS deleted
FROM ev e LEFT JOIN (SELECT * FROM latest WHERE rn = 1) l USING (feed, document_key)
GROUP BY e.feed, e.document_key
