-- Every version of every forum post with its label, but for those that a later delete of the post follows.
WITH cur AS (
  SELECT 'forum' AS feed, 'en' AS lang, 128 AS lim, CAST(row_number() OVER () AS VARCHAR) AS document_key, * FROM (
    SELECT DISTINCT event_id, cluster_time, operation_type, document_key AS dkey, full_document.source AS source, full_document.category AS category, full_document.url AS url, full_document.date AS date, full_document.text AS text, full_document.title AS title, full_document.comments AS comments FROM forum_post_changes c WHERE full_document IS NOT NULL AND operation_type <> 'delete'
    AND NOT EXISTS (SELECT 1 FROM forum_post_changes d WHERE d.operation_type = 'delete' AND d.document_key = c.document_key
      AND (d.cluster_time > c.cluster_time OR d.cluster_time = c.cluster_time AND d.event_id > c.event_id)))
),
toks AS (SELECT feed, document_key, regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r.,;:!?*()"''-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"''-])?|[.,;:!?*()"''-]+') AS t FROM cur),
hits AS (
  SELECT x.feed, x.document_key, sum(l.positive) AS p, sum(l.negative) AS n, sum(l.neutral) AS u
  FROM (SELECT c.feed, c.lang, c.document_key, unnest(k.t[1:c.lim]) AS tok FROM cur c JOIN toks k USING (feed, document_key)) x
  JOIN sentiment_lexicon l ON l.lang = x.lang AND l.term = x.tok
  GROUP BY ALL
),
sums AS (
  SELECT c.*, len(k.t) AS ntok, coalesce(h.p, 0) AS p, coalesce(h.n, 0) AS n, coalesce(h.u, 0) AS u
  FROM cur c JOIN toks k USING (feed, document_key) LEFT JOIN hits h USING (feed, document_key)
),
scored AS (
  SELECT *,
    CASE WHEN ntok = 0 THEN NULL WHEN u >= p AND u >= n THEN 'neutral' WHEN p >= n THEN 'positive' ELSE 'negative' END AS result
  FROM sums
)
SELECT event_id, cluster_time, dkey AS document_key, text, CASE WHEN result IS NULL THEN NULL ELSE upper(result[1]) || result[2:] END AS result FROM scored
