SELECT segment_id, word, doc_frequency, postings, searches
FROM index_entries
JOIN (SELECT word, count(DISTINCT search_id) AS searches FROM search_slots GROUP BY word) USING (word)
