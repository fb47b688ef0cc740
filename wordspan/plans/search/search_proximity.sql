WITH places AS (
    SELECT query_id, term_count, doc_id, pos, word FROM query_terms JOIN corpus_tokens USING (word)
    WHERE term_count > 1
),
nearest AS (
    SELECT query_id, doc_id, a.term_count, a.pos AS start_pos, b.word, min(b.pos) AS pos
    FROM places a JOIN places b USING (query_id, doc_id)
    WHERE b.pos BETWEEN a.pos AND a.pos + a.term_count + 9
    GROUP BY ALL
)
SELECT query_id, doc_id, start_pos, max(pos) AS end_pos
FROM nearest GROUP BY query_id, doc_id, start_pos, term_count HAVING count(*) = term_count
QUALIFY row_number() OVER (PARTITION BY query_id, doc_id ORDER BY end_pos - start_pos, start_pos) = 1
