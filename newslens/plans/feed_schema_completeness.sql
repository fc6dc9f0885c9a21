-- Per feed and declared field: documents, nulls and blanks.
SELECT 'german' AS feed, 'source' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.source IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.source IS NOT NULL AND regexp_matches(full_document.source, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM german_news_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'german' AS feed, 'title' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.title IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.title IS NOT NULL AND regexp_matches(full_document.title, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM german_news_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'german' AS feed, 'text' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.text IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.text IS NOT NULL AND regexp_matches(full_document.text, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM german_news_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'german' AS feed, 'category' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.category IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.category IS NOT NULL AND regexp_matches(full_document.category, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM german_news_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'german' AS feed, 'date' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.date IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.date IS NOT NULL AND regexp_matches(full_document.date, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM german_news_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'german' AS feed, 'url' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.url IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.url IS NOT NULL AND regexp_matches(full_document.url, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM german_news_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'english' AS feed, 'title' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.title IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.title IS NOT NULL AND regexp_matches(full_document.title, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM english_news_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'english' AS feed, 'text' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.text IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.text IS NOT NULL AND regexp_matches(full_document.text, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM english_news_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'english' AS feed, 'category' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.category IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.category IS NOT NULL AND regexp_matches(full_document.category, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM english_news_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'english' AS feed, 'date' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.date IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.date IS NOT NULL AND regexp_matches(full_document.date, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM english_news_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'english' AS feed, 'url' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.url IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.url IS NOT NULL AND regexp_matches(full_document.url, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM english_news_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'english' AS feed, 'source' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.source IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.source IS NOT NULL AND regexp_matches(full_document.source, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM english_news_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'forum' AS feed, 'source' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.source IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.source IS NOT NULL AND regexp_matches(full_document.source, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM forum_post_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'forum' AS feed, 'category' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.category IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.category IS NOT NULL AND regexp_matches(full_document.category, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM forum_post_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'forum' AS feed, 'url' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.url IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.url IS NOT NULL AND regexp_matches(full_document.url, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM forum_post_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'forum' AS feed, 'date' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.date IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.date IS NOT NULL AND regexp_matches(full_document.date, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM forum_post_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'forum' AS feed, 'text' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.text IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.text IS NOT NULL AND regexp_matches(full_document.text, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM forum_post_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'forum' AS feed, 'title' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.title IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.title IS NOT NULL AND regexp_matches(full_document.title, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM forum_post_changes WHERE full_document IS NOT NULL)
UNION ALL
SELECT 'forum' AS feed, 'comments' AS field, count(*) AS documents,
  count(*) FILTER (WHERE full_document.comments IS NULL) AS nulls,
  count(*) FILTER (WHERE full_document.comments IS NOT NULL AND regexp_matches(full_document.comments, '^[ \t\n\x0B\f\r]*$')) AS blanks
FROM (SELECT DISTINCT event_id, full_document FROM forum_post_changes WHERE full_document IS NOT NULL)
