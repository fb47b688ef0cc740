SELECT change_id, query_id, doc_id, changed_at, list(start ORDER BY start) AS positions
FROM (
    SELECT query_id, change_id, pos - slot AS start, slot_count
    FROM query_slots JOIN save_tokens USING (word) GROUP BY ALL HAVING count(*) = slot_count
)
JOIN changes USING (change_id)
GROUP BY ALL
