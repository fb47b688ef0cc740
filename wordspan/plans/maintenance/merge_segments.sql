SELECT word, doc_id, segment_id, positions, (count(*) OVER (PARTITION BY word))::INTEGER AS doc_frequency
FROM (FROM collection_postings QUALIFY segment_id = max(segment_id) OVER (PARTITION BY doc_id))
