WITH common AS (SELECT word FROM corpus_counts GROUP BY word ORDER BY sum(occurrences) DESC, word LIMIT 20)
SELECT first_word, second_word, doc_id, list(pos ORDER BY pos) AS positions
FROM corpus_pairs
WHERE first_word IN (FROM common) OR second_word IN (FROM common)
GROUP BY ALL
