-- Per annotator: valid judgments, those with a consensus, and agreements.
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
)
SELECT annotator, count(*) AS judgments, count(c.consensus) AS compared,
  count(*) FILTER (WHERE v.cl = c.consensus) AS agreed,
  CASE WHEN count(c.consensus) > 0 THEN count(*) FILTER (WHERE v.cl = c.consensus) / count(c.consensus) END AS rate
FROM valid v LEFT JOIN cons c USING (feed, document_key) GROUP BY annotator
