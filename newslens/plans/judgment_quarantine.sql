-- Judgments with a label that is not positive/negative/neutral after trimming and lower-casing,
-- or naming a document without events in its feed's change table.
WITH known AS (
  SELECT DISTINCT 'german' AS feed, document_key FROM german_news_changes
  UNION SELECT DISTINCT 'english', document_key FROM english_news_changes
  UNION SELECT DISTINCT 'forum', document_key FROM forum_post_changes
)
SELECT j.judgment_id, j.feed, j.document_key, j.annotator, j.label, j.judged_at,
  CASE WHEN lower(regexp_replace(j.label, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) IS NULL
         OR lower(regexp_replace(j.label, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) NOT IN ('positive', 'negative', 'neutral')
       THEN 'invalid_label' ELSE 'unknown_document' END AS reason
FROM sentiment_judgments j LEFT JOIN known k USING (feed, document_key)
WHERE lower(regexp_replace(j.label, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) IS NULL
   OR lower(regexp_replace(j.label, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) NOT IN ('positive', 'negative', 'neutral')
   OR k.document_key IS NULL
