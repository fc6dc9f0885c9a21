-- Forum full documents in declared field order; deletes and document-less updates give none.
SELECT full_document.source AS source, full_document.category AS category, full_document.url AS url,
       full_document.date AS date, full_document.text AS text, full_document.title AS title,
       full_document.comments AS comments
FROM forum_post_changes WHERE full_document IS NOT NULL
