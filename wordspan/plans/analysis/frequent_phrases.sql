WITH RECURSIVE places AS (
    SELECT word AS phrase, 1 AS word_count, doc_id, pos FROM corpus_tokens WHERE word != ''
    UNION ALL
    SELECT p.phrase || ' ' || t.word, p.word_count + 1, t.doc_id, t.pos
    FROM places p JOIN corpus_tokens t ON t.doc_id = p.doc_id AND t.pos = p.pos + 1
    WHERE t.word != ''
    QUALIFY count(DISTINCT t.doc_id) OVER (PARTITION BY p.phrase, t.word)
            >= greatest(3, 0.005 * (SELECT count(*) FROM corpus_files))
),
frequent AS (
    SELECT phrase, word_count, count(DISTINCT doc_id) AS doc_count, count(*) AS occurrences
    FROM places WHERE word_count > 1 GROUP BY ALL
)
FROM frequent
WHERE phrase NOT IN (SELECT regexp_replace(phrase, '^[a-z]+ ', '') FROM frequent)
  AND phrase NOT IN (SELECT regexp_replace(phrase, ' [a-z]+$', '') FROM frequent)
