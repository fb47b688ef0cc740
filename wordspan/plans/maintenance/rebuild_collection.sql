SELECT word AS _id, count(*)::INTEGER AS docFrequency,
       list({'docId': doc_id, 'positions': positions} ORDER BY doc_id) AS postings
FROM (SELECT word, doc_id, list(pos ORDER BY pos) AS positions FROM changed_corpus_tokens GROUP BY ALL)
GROUP BY word
