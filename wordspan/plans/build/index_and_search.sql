SELECT unnest(['text', 'collection']) AS store, query_id, doc_id, list(start ORDER BY start) AS positions
FROM query_matches
WHERE doc_id != '' AND NOT regexp_matches(doc_id, '[,"\r\n]|^[ \t-\r]|[ \t-\r]$')
GROUP BY query_id, doc_id
