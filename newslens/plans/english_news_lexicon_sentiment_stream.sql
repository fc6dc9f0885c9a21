-- Every full document of english_news_changes scored with the en lexicon (first 128 tokens).
WITH cur AS (
  SELECT 'english' AS feed, 'en' AS lang, 128 AS lim, CAST(row_number() OVER () AS VARCHAR) AS document_key, * FROM (
    SELECT event_id, cluster_time, operation_type, document_key AS dkey, full_document.title AS title, full_document.text AS text, full_document.category AS category, full_document.date AS date, full_document.url AS url, full_document.source AS source FROM english_news_changes WHERE full_document IS NOT NULL)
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
SELECT title, text, category, date, url, source, CASE WHEN result IS NULL THEN NULL ELSE upper(result[1]) || result[2:] END AS result, positive, negative, neutral FROM scored
