SELECT query_id, doc_id, list(start ORDER BY start) AS positions FROM query_matches GROUP BY query_id, doc_id
