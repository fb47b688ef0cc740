SELECT word, count(DISTINCT doc_id)::INTEGER AS doc_frequency, count(DISTINCT (doc_id, pos)) AS occurrences
FROM feed_words WHERE token IS NOT NULL GROUP BY word
