SELECT word, doc_id, list(pos ORDER BY pos) AS positions, change_id
FROM save_tokens JOIN winning_changes USING (change_id) GROUP BY ALL
