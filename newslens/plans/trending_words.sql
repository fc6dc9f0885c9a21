-- Words whose use in new documents rose most in the last week against the week before.
WITH ins AS (
SELECT DISTINCT 'german' AS feed, event_id, cluster_time, full_document.text AS text FROM german_news_changes WHERE full_document IS NOT NULL AND operation_type = 'insert'
UNION ALL
SELECT DISTINCT 'english' AS feed, event_id, cluster_time, full_document.text AS text FROM english_news_changes WHERE full_document IS NOT NULL AND operation_type = 'insert'
UNION ALL
SELECT DISTINCT 'forum' AS feed, event_id, cluster_time, full_document.text AS text FROM forum_post_changes WHERE full_document IS NOT NULL AND operation_type = 'insert'
),
lastt AS (SELECT max(cluster_time) AS t FROM ins),
win AS (SELECT cluster_time > lastt.t - INTERVAL 7 DAYS AS is_recent, text FROM ins, lastt
        WHERE cluster_time > lastt.t - INTERVAL 14 DAYS AND cluster_time <= lastt.t),
stop AS (SELECT DISTINCT lower(line) AS w FROM stopword_lines),
tok AS (SELECT is_recent, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r.,;:!?*()"''-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"''-])?|[.,;:!?*()"''-]+')) AS t FROM win),
words AS (SELECT is_recent, lower(regexp_replace(t, '[^A-Za-z0-9]+', '', 'g')) AS word FROM tok WHERE lower(t) NOT IN (SELECT w FROM stop)),
cw AS (SELECT * FROM words WHERE word <> ''),
c AS (SELECT word, count(*) FILTER (WHERE is_recent) AS recent, count(*) FILTER (WHERE NOT is_recent) AS previous FROM cw GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY (recent + 1) / (previous + 1) DESC, recent DESC, word) AS INTEGER) AS rank,
  word, recent, previous, (recent + 1) / (previous + 1) AS ratio
FROM c WHERE recent >= 20 ORDER BY rank LIMIT 20
