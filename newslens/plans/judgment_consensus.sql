-- Consensus label per judged document from valid (cleaned) judgments.
WITH valid AS (SELECT *, lower(regexp_replace(label, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS cl FROM sentiment_judgments WHERE lower(regexp_replace(label, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) IN ('positive', 'negative', 'neutral')),
votes AS (
  SELECT feed, document_key, count(*) AS judgments,
    count(*) FILTER (WHERE cl = 'positive') AS positive, count(*) FILTER (WHERE cl = 'negative') AS negative,
    count(*) FILTER (WHERE cl = 'neutral') AS neutral
  FROM valid GROUP BY ALL
),
cons AS (
  SELECT *, CASE
    WHEN positive > negative AND positive > neutral THEN 'positive'
    WHEN negative > positive AND negative > neutral THEN 'negative'
    WHEN neutral > positive AND neutral > negative THEN 'neutral' END AS consensus,
    greatest(positive, negative, neutral) / judgments AS agreement
  FROM votes
),
known AS (
SELECT DISTINCT 'german' AS feed, document_key FROM german_news_changes
UNION
SELECT DISTINCT 'english' AS feed, document_key FROM english_news_changes
UNION
SELECT DISTINCT 'forum' AS feed, document_key FROM forum_post_changes
)
SELECT c.*, k.document_key IS NOT NULL AS in_feed FROM cons c LEFT JOIN known k USING (feed, document_key)
