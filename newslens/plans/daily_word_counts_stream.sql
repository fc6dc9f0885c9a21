-- Cleaned words of distinct forum insert events per UTC day.
WITH ins AS (SELECT DISTINCT event_id, cluster_time, full_document.text AS text FROM forum_post_changes WHERE operation_type = 'insert' AND full_document IS NOT NULL),
d AS (SELECT CAST(cluster_time AT TIME ZONE 'UTC' AS DATE) AS day, text FROM ins),
stop AS (SELECT DISTINCT lower(line) AS w FROM stopword_lines),
tok AS (SELECT day, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r.,;:!?*()"''-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"''-])?|[.,;:!?*()"''-]+')) AS t FROM d),
words AS (SELECT day, lower(regexp_replace(t, '[^A-Za-z0-9]+', '', 'g')) AS word FROM tok WHERE lower(t) NOT IN (SELECT w FROM stop)),
cw AS (SELECT * FROM words WHERE word <> '')
SELECT day, word, count(*) AS count FROM cw GROUP BY ALL
