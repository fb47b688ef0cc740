SELECT a.doc_id, list(a.pos ORDER BY a.pos) AS positions
FROM document_tokens a JOIN document_tokens b ON a.doc_id = b.doc_id AND a.pos + 1 = b.pos
WHERE a.word = 'of' AND b.word = 'the'
GROUP BY ALL
