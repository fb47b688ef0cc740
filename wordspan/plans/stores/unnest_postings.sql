SELECT segment_id, word, posting.doc_id, posting.positions
FROM (SELECT segment_id, word, unnest(postings) AS posting FROM index_entries)
WHERE posting IS NOT NULL
