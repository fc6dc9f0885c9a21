-- Distinct events breaking the feed rules, named by the first rule broken.
SELECT * FROM (
  SELECT DISTINCT 'german' AS feed, event_id, document_key, CASE
    WHEN operation_type IS NULL OR operation_type NOT IN ('insert', 'update', 'replace', 'delete') THEN 'bad_operation'
    WHEN operation_type IN ('insert', 'replace') AND full_document IS NULL THEN 'missing_document'
    WHEN operation_type = 'delete' AND full_document IS NOT NULL THEN 'document_on_delete'
    WHEN full_document IS NOT NULL AND (full_document.text IS NULL OR regexp_matches(full_document.text, '^[ \t\n\x0B\f\r]*$')) THEN 'no_text'
    WHEN full_document IS NOT NULL AND (full_document.url IS NULL OR regexp_matches(full_document.url, '^[ \t\n\x0B\f\r]*$')) THEN 'no_url'
    WHEN received_at < cluster_time THEN 'arrived_early'
  END AS reason
  FROM german_news_changes
) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT DISTINCT 'english' AS feed, event_id, document_key, CASE
    WHEN operation_type IS NULL OR operation_type NOT IN ('insert', 'update', 'replace', 'delete') THEN 'bad_operation'
    WHEN operation_type IN ('insert', 'replace') AND full_document IS NULL THEN 'missing_document'
    WHEN operation_type = 'delete' AND full_document IS NOT NULL THEN 'document_on_delete'
    WHEN full_document IS NOT NULL AND (full_document.text IS NULL OR regexp_matches(full_document.text, '^[ \t\n\x0B\f\r]*$')) THEN 'no_text'
    WHEN full_document IS NOT NULL AND (full_document.url IS NULL OR regexp_matches(full_document.url, '^[ \t\n\x0B\f\r]*$')) THEN 'no_url'
    WHEN received_at < cluster_time THEN 'arrived_early'
  END AS reason
  FROM english_news_changes
) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT DISTINCT 'forum' AS feed, event_id, document_key, CASE
    WHEN operation_type IS NULL OR operation_type NOT IN ('insert', 'update', 'replace', 'delete') THEN 'bad_operation'
    WHEN operation_type IN ('insert', 'replace') AND full_document IS NULL THEN 'missing_document'
    WHEN operation_type = 'delete' AND full_document IS NOT NULL THEN 'document_on_delete'
    
    WHEN full_document IS NOT NULL AND (full_document.url IS NULL OR regexp_matches(full_document.url, '^[ \t\n\x0B\f\r]*$')) THEN 'no_url'
    WHEN received_at < cluster_time THEN 'arrived_early'
  END AS reason
  FROM forum_post_changes
) WHERE reason IS NOT NULL
