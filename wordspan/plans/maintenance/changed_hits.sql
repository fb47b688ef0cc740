WITH new_matches AS (
    SELECT query_id, doc_id, pos - slot AS start, slot_count
    FROM query_slots JOIN changed_corpus_tokens USING (word) GROUP BY ALL HAVING count(*) = slot_count
)
SELECT query_id, doc_id, old_positions, new_positions,
       CASE WHEN old_positions IS NULL THEN 'gained'
            WHEN new_positions IS NULL THEN 'lost'
            ELSE 'moved' END AS difference
FROM (SELECT query_id, doc_id, list(start ORDER BY start) AS old_positions FROM query_matches GROUP BY ALL)
FULL JOIN (SELECT query_id, doc_id, list(start ORDER BY start) AS new_positions FROM new_matches GROUP BY ALL)
USING (query_id, doc_id)
WHERE old_positions IS DISTINCT FROM new_positions
