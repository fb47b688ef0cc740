SELECT doc_id,
       (row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 8) DESC, word))::INTEGER AS keyword_rank,
       word, occurrences::INTEGER AS occurrences, score
FROM (
    SELECT *, occurrences * ln((SELECT count(DISTINCT doc_id) FROM corpus_counts) / doc_frequency) AS score
    FROM corpus_counts JOIN corpus_vocabulary USING (word)
)
QUALIFY keyword_rank <= 5
