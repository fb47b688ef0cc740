WITH lengths AS (
    SELECT doc_id, sum(occurrences) AS length, avg(sum(occurrences)) OVER () AS mean, count(*) OVER () AS files
    FROM corpus_counts GROUP BY doc_id
),
scores AS (
    SELECT query_id, doc_id,
           sum(ln(1 + (files - doc_frequency + 0.5) / (doc_frequency + 0.5))
               * 2.2 * occurrences / (occurrences + 1.2 * (0.25 + 0.75 * length / mean))) AS score
    FROM query_terms JOIN corpus_counts USING (word) JOIN corpus_vocabulary USING (word) JOIN lengths USING (doc_id)
    GROUP BY ALL
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 8) DESC, doc_id))::INTEGER AS hit_rank,
       doc_id, score
FROM scores QUALIFY hit_rank <= 10
