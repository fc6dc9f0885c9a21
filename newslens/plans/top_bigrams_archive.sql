-- The 20 commonest neighbouring cleaned-word pairs.
WITH stop AS (SELECT list(DISTINCT lower(line)) AS ws FROM stopword_lines),
feat AS (
  SELECT list_filter(list_transform(list_filter(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r.,;:!?*()"''-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"''-])?|[.,;:!?*()"''-]+'), lambda t: NOT list_contains(ws, lower(t))),
    lambda t: lower(regexp_replace(t, '[^A-Za-z0-9]+', '', 'g'))), lambda w: w <> '') AS f
  FROM archive_articles, stop
),
pairs AS (SELECT f[i] AS first, f[i + 1] AS second FROM feat, range(1, len(f)) r(i))
SELECT first, second, count(*) AS count FROM pairs GROUP BY ALL ORDER BY count DESC, first, second LIMIT 20
