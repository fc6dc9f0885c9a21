-- Documents whose lexicon label differs between first and latest version.
WITH v AS (
SELECT DISTINCT 'german' AS feed, event_id, cluster_time, operation_type, document_key, full_document.text AS text FROM german_news_changes WHERE full_document IS NOT NULL
UNION ALL
SELECT DISTINCT 'english' AS feed, event_id, cluster_time, operation_type, document_key, full_document.text AS text FROM english_news_changes WHERE full_document IS NOT NULL
UNION ALL
SELECT DISTINCT 'forum' AS feed, event_id, cluster_time, operation_type, document_key, full_document.text AS text FROM forum_post_changes WHERE full_document IS NOT NULL
),
ends AS (
  SELECT feed, document_key, count(*) AS versions,
    arg_min(text, (cluster_time, event_id)) AS first_text, arg_max(text, (cluster_time, event_id)) AS last_text
  FROM v GROUP BY ALL HAVING count(*) >= 2
),
cur AS (
  SELECT feed, CASE WHEN feed = 'german' THEN 'de' ELSE 'en' END AS lang, CASE WHEN feed = 'german' THEN 512 ELSE 128 END AS lim,
    document_key || '#first' AS document_key, first_text AS text FROM ends
  UNION ALL
  SELECT feed, CASE WHEN feed = 'german' THEN 'de' ELSE 'en' END, CASE WHEN feed = 'german' THEN 512 ELSE 128 END,
    document_key || '#last', last_text FROM ends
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
SELECT e.feed, e.document_key, e.versions, f.result AS first_result, l.result AS last_result
FROM ends e JOIN scored f ON f.feed = e.feed AND f.document_key = e.document_key || '#first'
JOIN scored l ON l.feed = e.feed AND l.document_key = e.document_key || '#last'
WHERE f.result IS DISTINCT FROM l.result
