WITH RECURSIVE runs AS (
    SELECT phrase, slot AS first_slot, 1 AS length, word AS part, doc_id, pos
    FROM phrase_slots ANTI JOIN phrase_matches USING (phrase) JOIN corpus_tokens USING (word)
    UNION ALL
    SELECT r.phrase, r.first_slot, r.length + 1, r.part || ' ' || t.word, t.doc_id, t.pos
    FROM runs r
    JOIN corpus_tokens t ON t.doc_id = r.doc_id AND t.pos = r.pos + 1
    WHERE starts_with(split_part(r.phrase, ' ', r.first_slot + r.length + 1) || ' ', t.word || ' ') AND t.word != ''
)
SELECT phrase, part AS best_part, length AS part_terms, count(DISTINCT doc_id) AS doc_count
FROM runs GROUP BY phrase, first_slot, length, part
QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY length DESC, first_slot) = 1
