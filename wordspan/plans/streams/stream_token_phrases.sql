SELECT query_id, doc_id, start AS pos
FROM (
    SELECT query_id, doc_id, pos - slot AS start, slot_count
    FROM query_slots JOIN feed_words USING (word) GROUP BY ALL HAVING count(DISTINCT slot) = slot_count
)
