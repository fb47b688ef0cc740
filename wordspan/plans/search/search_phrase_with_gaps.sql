WITH spaced_slots AS (
    SELECT id::BIGINT AS query_id, word, pos - min(pos) OVER (PARTITION BY id) AS slot,
           count(*) OVER (PARTITION BY id) AS slot_count
    FROM tokens WHERE origin = 'queries' AND word != ''
)
SELECT query_id, doc_id, list(start ORDER BY start) AS positions
FROM (
    SELECT query_id, doc_id, pos - slot AS start, slot_count
    FROM spaced_slots JOIN corpus_tokens USING (word) GROUP BY ALL HAVING count(*) = slot_count
)
GROUP BY ALL
