SELECT first_word, second_word, occurrences, doc_count,
       occurrences * sum(occurrences) OVER ()
           / (sum(occurrences) OVER (PARTITION BY first_word) * sum(occurrences) OVER (PARTITION BY second_word))
           AS lift
FROM (
    SELECT first_word, second_word, count(*) AS occurrences, count(DISTINCT doc_id) AS doc_count
    FROM corpus_pairs GROUP BY ALL
)
QUALIFY doc_count >= 5
