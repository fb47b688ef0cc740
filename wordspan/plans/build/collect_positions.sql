SELECT word, doc_id, list(DISTINCT pos ORDER BY pos) AS positions
FROM feed_words WHERE token IS NOT NULL GROUP BY ALL
