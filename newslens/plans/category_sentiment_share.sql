-- Label split of current documents per feed and cleaned category.
WITH cur AS (
  SELECT 'german' AS feed, 'de' AS lang, 512 AS lim, document_key, event_id, cluster_time, first_time, full_document.source AS source, full_document.title AS title, full_document.text AS text, full_document.category AS category, full_document.date AS date, full_document.url AS url, CAST(NULL AS VARCHAR) AS comments
  FROM (
    SELECT *, min(cluster_time) OVER (PARTITION BY document_key) AS first_time,
      CASE WHEN operation_type = 'delete' OR full_document IS NOT NULL THEN
        row_number() OVER (PARTITION BY document_key, (operation_type = 'delete' OR full_document IS NOT NULL) ORDER BY cluster_time DESC, event_id DESC) END AS rn
    FROM german_news_changes
  ) WHERE rn = 1 AND operation_type IS DISTINCT FROM 'delete'
  UNION ALL
  SELECT 'english' AS feed, 'en' AS lang, 128 AS lim, document_key, event_id, cluster_time, first_time, full_document.source AS source, full_document.title AS title, full_document.text AS text, full_document.category AS category, full_document.date AS date, full_document.url AS url, CAST(NULL AS VARCHAR) AS comments
  FROM (
    SELECT *, min(cluster_time) OVER (PARTITION BY document_key) AS first_time,
      CASE WHEN operation_type = 'delete' OR full_document IS NOT NULL THEN
        row_number() OVER (PARTITION BY document_key, (operation_type = 'delete' OR full_document IS NOT NULL) ORDER BY cluster_time DESC, event_id DESC) END AS rn
    FROM english_news_changes
  ) WHERE rn = 1 AND operation_type IS DISTINCT FROM 'delete'
  UNION ALL
  SELECT 'forum' AS feed, 'en' AS lang, 128 AS lim, document_key, event_id, cluster_time, first_time, full_document.source AS source, full_document.title AS title, full_document.text AS text, full_document.category AS category, full_document.date AS date, full_document.url AS url, full_document.comments AS comments
  FROM (
    SELECT *, min(cluster_time) OVER (PARTITION BY document_key) AS first_time,
      CASE WHEN operation_type = 'delete' OR full_document IS NOT NULL THEN
        row_number() OVER (PARTITION BY document_key, (operation_type = 'delete' OR full_document IS NOT NULL) ORDER BY cluster_time DESC, event_id DESC) END AS rn
    FROM forum_post_changes
  ) WHERE rn = 1 AND operation_type IS DISTINCT FROM 'delete'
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
    CASE WHEN ntok = 0 THEN NULL WHEN u >= p AND u >= n THEN 'neutral' WHEN p >= n THEN 'positive' ELSE 'negative' END AS result,
    CASE WHEN ntok > 0 THEN exp(p - greatest(p, n, u)) / (exp(p - greatest(p, n, u)) + exp(n - greatest(p, n, u)) + exp(u - greatest(p, n, u))) END AS positive,
    CASE WHEN ntok > 0 THEN exp(n - greatest(p, n, u)) / (exp(p - greatest(p, n, u)) + exp(n - greatest(p, n, u)) + exp(u - greatest(p, n, u))) END AS negative,
    CASE WHEN ntok > 0 THEN exp(u - greatest(p, n, u)) / (exp(p - greatest(p, n, u)) + exp(n - greatest(p, n, u)) + exp(u - greatest(p, n, u))) END AS neutral
  FROM sums
)
SELECT feed, CASE WHEN category IS NULL OR lower(regexp_replace(category, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) = '' THEN 'unknown' ELSE lower(regexp_replace(category, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) END AS category, count(*) AS documents, count(result) AS scored,
  count(*) FILTER (WHERE result = 'positive') AS positive, count(*) FILTER (WHERE result = 'negative') AS negative,
  count(*) FILTER (WHERE result = 'neutral') AS neutral,
  CASE WHEN count(result) > 0 THEN count(*) FILTER (WHERE result = 'negative') / count(result) END AS negative_share
FROM scored GROUP BY 1, 2
