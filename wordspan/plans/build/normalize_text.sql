SELECT doc_id, CASE WHEN body IS NOT NULL THEN coalesce(joined, '') END AS normalized
FROM corpus_files
LEFT JOIN (SELECT doc_id, string_agg(word, ' ' ORDER BY pos) AS joined FROM corpus_tokens GROUP BY ALL)
USING (doc_id)
