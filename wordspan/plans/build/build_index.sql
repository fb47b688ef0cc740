SELECT word, count(*)::INTEGER AS doc_frequency,
       list({'doc_id': doc_id, 'positions': positions} ORDER BY doc_id) AS postings
FROM (SELECT word, doc_id, list(pos ORDER BY pos) AS positions FROM document_tokens GROUP BY ALL)
GROUP BY word
