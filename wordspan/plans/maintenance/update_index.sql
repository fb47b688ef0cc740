SELECT word, doc_id, list(pos ORDER BY pos) AS positions,
       (count(*) OVER (PARTITION BY word))::INTEGER AS doc_frequency
FROM changed_corpus_tokens GROUP BY word, doc_id
