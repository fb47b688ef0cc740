SELECT query_id, segment_id, doc_id,
       list({'word': word, 'positions': positions} ORDER BY word) AS term_positions
FROM query_terms JOIN collection_postings USING (word)
GROUP BY ALL
