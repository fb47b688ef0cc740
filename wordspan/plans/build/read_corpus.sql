SELECT doc_id, body
FROM corpus_files
WHERE body != '' AND ends_with(doc_id, '.txt') AND NOT regexp_matches(doc_id, '^[._]|[/:]')
