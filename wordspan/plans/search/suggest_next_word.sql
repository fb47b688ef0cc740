SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY count(*) DESC, word))::INTEGER AS suggestion_rank,
       word AS next_word, count(*) AS occurrences, count(DISTINCT m.doc_id) AS doc_count
FROM query_matches m JOIN corpus_tokens t ON m.doc_id = t.doc_id AND t.pos = m.start + m.slot_count
WHERE word != '' GROUP BY query_id, word
QUALIFY suggestion_rank <= 5
