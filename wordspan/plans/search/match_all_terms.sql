SELECT query_id, doc_id, list({'word': word, 'positions': positions} ORDER BY word) AS term_positions
FROM query_terms JOIN corpus_postings USING (word)
GROUP BY query_id, doc_id, term_count HAVING count(*) = term_count
